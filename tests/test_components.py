"""Connected components run until nothing changes, however long the chains."""

from __future__ import annotations

import random

from canopy.operators.components import connected_components


def _roots(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.root for r in connected_components(df).collect()}


def test_long_chain_with_shuffled_ids(spark):
    ids = list(range(2000))
    random.Random(5).shuffle(ids)
    roots = _roots(spark, list(zip(ids, ids[1:])))
    assert roots == {i: 0 for i in ids}


def test_several_components_loops_and_repeats(spark):
    roots = _roots(spark, [(1, 2), (2, 1), (2, 3), (9, 8), (5, 5), (3, 3)])
    assert roots == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8}


def test_no_edges(spark):
    assert _roots(spark, []) == {}
