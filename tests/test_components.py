"""Connected components against a plain union-find, and on a long chain."""

from __future__ import annotations

import random

from callscope.operators.components import connected_components


def brute(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def found(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in connected_components(spark, df, "a", "b").collect()}


def test_random_graph_with_repeats_nulls_and_loops(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)]
    edges += edges[:9] + [(None, 4), (7, None), (500, 500)]
    assert found(spark, edges) == brute(edges)


def test_long_chain_in_shuffled_order(spark):
    names = list(range(300))
    random.Random(5).shuffle(names)
    assert set(found(spark, list(zip(names, names[1:]))).values()) == {0}


def test_no_edges(spark):
    assert found(spark, []) == {}
