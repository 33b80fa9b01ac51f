"""Ordered scans that stay distributed: gaps, sessions and running maxima.

A window without a partition key would send every row to one task.  These
helpers cut the ordering key into blocks of bounded size, solve each block
in its own window partition, and stitch the blocks through a table with one
row per block, which is small next to the data; sessions reduce the times
to fixed-width buckets first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gaps_in_longs(values: DataFrame, col: str, block: int = 1 << 20) -> DataFrame:
    """Maximal runs of integers missing between the smallest and largest value.

    ``values`` holds one long column; duplicates are allowed.  Returns
    (gap_start, gap_end, size) for each run of absent integers lying strictly
    between present ones.
    """
    v = values.select(F.col(col).cast("long").alias("v")).where(F.col("v").isNotNull()).distinct()
    v = v.withColumn("b", F.floor(F.col("v") / block))
    inner = v.withColumn("prev", F.lag("v").over(Window.partitionBy("b").orderBy("v")))
    inner_gaps = inner.where(F.col("prev").isNotNull() & (F.col("v") - F.col("prev") > 1)) \
        .select((F.col("prev") + 1).alias("gap_start"), (F.col("v") - 1).alias("gap_end"))
    blocks = v.groupBy("b").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    blocks = blocks.withColumn("prev_hi", F.lag("hi").over(Window.orderBy("b")))
    cross = blocks.where(F.col("prev_hi").isNotNull() & (F.col("lo") - F.col("prev_hi") > 1)) \
        .select((F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end"))
    return inner_gaps.unionByName(cross).withColumn(
        "size", F.col("gap_end") - F.col("gap_start") + 1)


def with_session_start(df: DataFrame, col: str, gap_seconds: float,
                       bucket_seconds: float = 60.0) -> DataFrame:
    """Add ``session_start`` to each row: the first time of its session, where a
    session breaks wherever consecutive distinct times are more than
    ``gap_seconds`` apart.

    No break can fall inside a time bucket narrower than the gap, so the times
    are first reduced to each bucket's earliest and latest value.  That table
    is bounded by the time span, not by the rows, and one ordered pass over it
    finds every break; the rows then join their bucket's session start.
    """
    width = int(min(bucket_seconds, gap_seconds) * 1_000_000)
    gap = int(gap_seconds * 1_000_000)
    us = F.unix_micros(F.col(col))
    keyed = df.withColumn("_sb", F.floor(us / width))
    buckets = keyed.where(F.col(col).isNotNull()).groupBy("_sb").agg(
        F.min(us).alias("_lo"), F.max(us).alias("_hi"))
    w = Window.orderBy("_sb")
    buckets = buckets.withColumn("_prev_hi", F.lag("_hi").over(w))
    buckets = buckets.withColumn("_start", F.when(
        F.col("_prev_hi").isNull() | (F.col("_lo") - F.col("_prev_hi") > gap), F.col("_lo")))
    buckets = buckets.select("_sb", F.timestamp_micros(F.max("_start").over(
        w.rowsBetween(Window.unboundedPreceding, 0))).alias("session_start"))
    return keyed.join(buckets, "_sb", "left").drop("_sb")


def previous_max(df: DataFrame, keys: list[str], order: str, value: str,
                 block: int = 1 << 16) -> DataFrame:
    """Add ``prev_max``: the largest ``value`` among rows of the same keys with
    a lower ``order``.  ``order`` is a long, unique within the keys.

    Each key is cut into blocks of ``block`` consecutive order values, so a key
    holding most of the rows still spreads over many tasks.
    """
    d = df.withColumn("_b", F.floor(F.col(order) / block))
    w = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.max(value).over(w))
    blocks = d.groupBy(*keys, "_b").agg(F.max(value).alias("_bmax"))
    blocks = blocks.withColumn("_carried", F.max("_bmax").over(
        Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
    d = d.join(blocks.select(*keys, "_b", "_carried"), [*keys, "_b"])
    return d.withColumn("prev_max", F.greatest("_local", "_carried")).drop("_b", "_local", "_carried")
