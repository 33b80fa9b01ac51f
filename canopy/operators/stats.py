"""Exact order statistics with bounded window partitions.

An exact median needs the ordered values of each group, but sorting every
value of a group in one window partition would put a group holding a third
of the data into one task.  Here values are first counted per (group,
value), then per (group, bucket) of width ``bucket_width``; a window over the
buckets, whose number per group is bounded by the value range, finds the
bucket holding each middle rank, and only the values inside those buckets
are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_CLAMP = 1e12


def exact_median(df: DataFrame, keys: list[str], value: str, name: str,
                 bucket_width: float = 1e-3) -> DataFrame:
    """Median of ``value`` per keys; for an even count, the mean of the two
    middle values.  ``value`` must hold no NULL or NaN."""
    v = F.col(value)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    clamped = F.least(F.greatest(v, F.lit(-_CLAMP)), F.lit(_CLAMP))
    counts = counts.withColumn("_bk", F.floor(clamped / bucket_width))
    buckets = counts.groupBy(*keys, "_bk").agg(F.sum("_c").alias("_bc"))
    w = Window.partitionBy(*keys)
    below = F.sum("_bc").over(w.orderBy("_bk").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_bc")
    buckets = buckets.withColumn("_below", below).withColumn("_n", F.sum("_bc").over(w))

    def ranks_within(ranks, before, count):
        return F.filter(ranks, lambda r: (r > before) & (r <= before + count))

    # The two middle ranks, equal for an odd count, in the buckets that hold them.
    middle = F.array(F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1)
    buckets = buckets.select(*keys, "_bk", "_below", ranks_within(
        middle, F.col("_below"), F.col("_bc")).alias("_ranks")).where(F.size("_ranks") > 0)
    inside = Window.partitionBy(*keys, "_bk").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"b.{k}")) for k in [*keys, "_bk"]]
    near = counts.alias("c").join(buckets.alias("b"), same).select("c.*", "_below", "_ranks").withColumn(
        "_before", F.col("_below") + F.sum("_c").over(inside) - F.col("_c"))
    taken = F.size(ranks_within(F.col("_ranks"), F.col("_before"), F.col("_c")))
    return near.withColumn("_taken", taken).where(F.col("_taken") > 0).groupBy(*keys).agg(
        (F.sum(v * F.col("_taken")) / 2).alias(name))
