"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _edge_digest(edges: DataFrame) -> tuple:
    """Row count and order-free hash of a set of edges: equal for equal sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of each node's component, for every node on an edge.

    ``edges`` has columns a, b (any order; self loops are ignored).  Alternates
    the large-star and small-star steps of Kiveris et al. (2014) until a round
    changes nothing, which takes O(log^2 n) rounds, each a few joins and
    grouped minima.  Every round's edge set is written as a reliable
    checkpoint before the next round reads it: the lineage stays one round
    long, and a lost executor costs one round, not the whole history.
    Returns (node, root).
    """
    e = (edges.where(F.col("a") != F.col("b"))
         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
         .distinct().checkpoint())
    digest = _edge_digest(e)
    while digest[0]:
        both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            e.select(F.col("b").alias("u"), F.col("a").alias("v")))
        m = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(m, "u")
                 .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
        ms = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = (large.join(ms, "a").where(F.col("b") != F.col("m"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        e = moved.unionByName(ms.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        before, digest = digest, _edge_digest(e)
        if digest == before:
            break
    nodes = e.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        e.select(F.col("b").alias("node"), F.col("b").alias("root")))
    return nodes.groupBy("node").agg(F.min("root").alias("root"))
