"""Connected components against hand-made graphs and a plain union-find."""

from __future__ import annotations

import random

import pytest

from sourcelens.operators.components import connected_components


def plain_components(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def found(spark, edges, kind="bigint"):
    rows = connected_components(spark.createDataFrame(edges, f"a {kind}, b {kind}")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_long_chain(spark):
    chain = list(range(400))
    random.Random(1).shuffle(chain)
    assert set(found(spark, list(zip(chain, chain[1:]))).values()) == {0}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)] + [(7, i) for i in range(200, 260)]
    edges += [(None, 3), (4, None), (5, 5), (5, 5), (999, 999)]
    assert found(spark, edges) == plain_components(edges)


def test_text_nodes_and_no_edges(spark):
    assert found(spark, [("b", "a"), ("c", "b"), ("x", "y")], "string") == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}
    assert found(spark, []) == {}
