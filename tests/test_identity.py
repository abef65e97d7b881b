"""Connected components against a brute-force union-find."""

from __future__ import annotations

import random

from sourcelens.operators.identity import contact_groups


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for node, link in pairs:
        by_link.setdefault(link, set()).add(node)
    for nodes in by_link.values():
        if len(nodes) < 2:
            continue
        nodes = sorted(nodes)
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for node in {n for nodes in by_link.values() if len(nodes) >= 2 for n in nodes}:
        members.setdefault(find(node), []).append(node)
    return {n: min(ms) for ms in members.values() for n in ms}


def test_chain_and_random_graph(spark):
    # a long chain needs several rounds; the rest is random with repeated pairs
    rng = random.Random(5)
    pairs = [(f"c{i:03d}", f"l{i}") for i in range(300)] + [(f"c{i + 1:03d}", f"l{i}") for i in range(300)]
    pairs += [(f"n{rng.randrange(80):03d}", f"r{rng.randrange(60)}") for _ in range(150)]
    pairs += pairs[:10]
    df = spark.createDataFrame(pairs, "node string, link string")
    got = {r.node: r.label for r in contact_groups(df).collect()}
    assert got == union_find(pairs)
    assert got["c300"] == "c000"
