"""Connected components of an edge table by alternating stars.

Each round first hangs every node's larger neighbours on its smallest
neighbour, then does the same among its smaller neighbours. Distances shrink
geometrically, so a chain of any length resolves in a few rounds, and no round
ever holds more edges than the one before plus the nodes. A node with very many
edges is only ever aggregated to its minimum (combined on the map side) and
joined back from a stored table, a join that adaptive execution can
split. Every round is stored, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcelens.session import stored


def _hang_on_smallest(pairs: DataFrame) -> DataFrame:
    """(node, near) pairs with the smallest of each node and its ``near`` nodes as ``root``."""
    smallest = stored(pairs.groupBy("node").agg(F.min("near").alias("root")))
    return pairs.join(smallest, "node").select("node", "near", F.least("node", "root").alias("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, whose two columns hold linked nodes.

    The component is its smallest node. Links may repeat, run either way or
    link a node to itself; links with a null end are ignored. Nodes may be of
    any type that Spark orders.
    """
    given = edges.toDF("node", "near").where("node IS NOT NULL AND near IS NOT NULL")
    loops = given.where("node = near").select("node", F.col("node").alias("component"))
    stars = given.where("node <> near").select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
    stars = stored(stars.distinct())
    before = None
    while True:
        both_ways = stars.union(stars.select("near", "node"))
        large = _hang_on_smallest(both_ways).where("near > node").select(F.col("near").alias("node"), F.col("root").alias("near"))
        small = _hang_on_smallest(stored(large.distinct()))
        rehung = small.select(F.explode(F.array("node", "near")).alias("node"), F.col("root").alias("near"))
        stars = stored(rehung.where("node <> near").distinct())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = stars.select("near").distinct()
    members = stars.select("node", F.col("near").alias("component")).union(roots.select("near", "near"))
    return members.union(loops).groupBy("node").agg(F.min("component").alias("component"))
