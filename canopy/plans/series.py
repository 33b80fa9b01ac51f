"""Panel queries over the history tables, and questions about snapshots.

The panel series return every stored row, in panel order; the snapshot
questions treat each distinct timestamp of a history as one snapshot.
Histories hold one snapshot per report run, so their distinct timestamps
are few next to their rows; windows ordered over snapshots only ever see
that small set.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.basic import sort_by_count, sort_by_time


def series_district_totals(history: DataFrame) -> DataFrame:
    return sort_by_time(history.select("timestamp", "total_trees", "arrondissement"))


def series_species_counts(history: DataFrame) -> DataFrame:
    return sort_by_count(history.select("timestamp", "count", "espece"))


def series_avg_height(history: DataFrame) -> DataFrame:
    return sort_by_time(history.select("timestamp", "avg_height", "espece"))


def series_height_range(history: DataFrame) -> DataFrame:
    return sort_by_time(history.select("timestamp", "max_height", "min_height", "espece"))


def series_remarkable(history: DataFrame) -> DataFrame:
    return sort_by_time(history.select("timestamp", "total_trees", "remarkable_trees",
                                       "arrondissement"))


def series_locations(history: DataFrame) -> DataFrame:
    return sort_by_time(history.select("timestamp", "lat", "lon", "espece"))


def latest_district_totals(history: DataFrame) -> DataFrame:
    """Rows of the most recent snapshot, identical rows once."""
    latest = history.agg(F.max("timestamp").alias("latest"))
    return (history.join(latest, history["timestamp"] == latest["latest"])
            .select("arrondissement", "total_trees", "timestamp").distinct())


def snapshot_deltas(history: DataFrame) -> DataFrame:
    """Change of each district's total from its previous snapshot.

    Several totals for one district and time: the largest is used.
    """
    per = history.groupBy("arrondissement", "timestamp").agg(
        F.max("total_trees").cast("long").alias("total_trees"))
    w = Window.partitionBy("arrondissement").orderBy("timestamp")
    return (per.withColumn("previous_total", F.lag("total_trees").over(w))
            .withColumn("delta", F.col("total_trees") - F.col("previous_total")))


def remarkable_ratio_trend(history: DataFrame) -> DataFrame:
    """Share of remarkable rows over all districts per snapshot."""
    per = history.distinct().groupBy("timestamp").agg(
        F.sum("total_trees").cast("long").alias("total_trees"),
        F.sum("remarkable_trees").cast("long").alias("remarkable_trees"))
    return per.withColumn("ratio", F.when(F.col("total_trees") != 0,
                                          F.col("remarkable_trees") / F.col("total_trees")))


def species_rank_changes(history: DataFrame) -> DataFrame:
    """Rank of each species per snapshot (ties share the lowest rank) and its
    rank in the previous snapshot of the table."""
    per = history.groupBy("timestamp", "espece").agg(F.max("count").cast("long").alias("count"))
    ranked = per.withColumn("rank", F.rank().over(
        Window.partitionBy("timestamp").orderBy(F.col("count").desc())).cast("int"))
    snaps = per.select("timestamp").distinct()
    snaps = snaps.withColumn("prev_ts", F.lag("timestamp").over(Window.orderBy("timestamp")))
    cur = ranked.join(snaps, "timestamp")
    prev = ranked.select(F.col("timestamp").alias("p_ts"), F.col("espece").alias("p_esp"),
                         F.col("rank").alias("previous_rank"))
    out = cur.join(prev, (cur["prev_ts"] == prev["p_ts"]) & cur["espece"].eqNullSafe(prev["p_esp"]),
                   "left")
    return out.select("timestamp", "espece", "count", "rank", "previous_rank",
                      (F.col("previous_rank") - F.col("rank")).cast("int").alias("change"))


def history_retry_snapshots(histories: dict[str, DataFrame],
                            gap: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Snapshots written at most ``gap`` after the previous one of their table."""
    parts = [h.groupBy("timestamp").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("table_name", F.lit(name)) for name, h in histories.items()]
    snaps = parts[0]
    for p in parts[1:]:
        snaps = snaps.unionByName(p)
    w = Window.partitionBy("table_name").orderBy("timestamp")
    snaps = snaps.where(F.col("timestamp").isNotNull()).withColumn(
        "previous_timestamp", F.lag("timestamp").over(w))
    within = (F.unix_micros("timestamp") - F.unix_micros("previous_timestamp")
              <= int(gap.total_seconds() * 1_000_000))
    return snaps.where(within).select("table_name", "timestamp", "previous_timestamp", "rows")


def history_unit_break(history: DataFrame, threshold: float = 60.0) -> DataFrame:
    """Restate the height history in metres, marking where the unit changed.

    Early snapshots hold circumferences in centimetres, later ones heights in
    metres.  A snapshot whose median ``avg_height`` over its species exceeds
    ``threshold`` (no plausible tree height in metres does) is taken as
    centimetres and divided by 100.  ``unit_break`` is true on the rows of
    the first metre snapshot that follows a centimetre one.
    """
    snaps = history.where(~F.isnan("avg_height")).groupBy("timestamp").agg(
        F.percentile_approx("avg_height", 0.5).alias("median_avg"))
    snaps = snaps.withColumn("unit", F.when(F.col("median_avg") > threshold, "cm").otherwise("m"))
    w = Window.orderBy("timestamp")
    snaps = snaps.withColumn("prev_unit", F.lag("unit").over(w))
    snaps = snaps.withColumn("unit_break", (F.col("unit") == "m") & (F.col("prev_unit") == "cm"))
    out = history.join(snaps.select("timestamp", "unit", "unit_break"), "timestamp", "left")
    scale = F.when(F.col("unit") == "cm", F.lit(0.01)).otherwise(F.lit(1.0))
    return out.select("timestamp", "espece", "unit",
                      (F.col("avg_height") * scale).alias("avg_height_m"),
                      (F.col("max_height") * scale).alias("max_height_m"),
                      (F.col("min_height") * scale).alias("min_height_m"),
                      F.col("count").cast("long").alias("count"),
                      F.coalesce("unit_break", F.lit(False)).alias("unit_break"))


SERIES_DISTRICT_TOTALS_SQL = """
SELECT "timestamp", total_trees, arrondissement FROM district_count_history
"""
SERIES_SPECIES_COUNTS_SQL = """
SELECT "timestamp", "count", espece FROM species_count_history
"""
SERIES_AVG_HEIGHT_SQL = """
SELECT "timestamp", avg_height, espece FROM height_stats_history
"""
SERIES_HEIGHT_RANGE_SQL = """
SELECT "timestamp", max_height, min_height, espece FROM height_stats_history
"""
SERIES_REMARKABLE_SQL = """
SELECT "timestamp", total_trees, remarkable_trees, arrondissement FROM remarkable_history
"""
SERIES_LOCATIONS_SQL = """
SELECT "timestamp", lat, lon, espece FROM location_history
"""
LATEST_DISTRICT_TOTALS_SQL = """
SELECT DISTINCT arrondissement, total_trees, "timestamp" FROM district_count_history
WHERE "timestamp" = (SELECT max("timestamp") FROM district_count_history)
"""
SNAPSHOT_DELTAS_SQL = """
WITH per AS (
  SELECT arrondissement, "timestamp", CAST(max(total_trees) AS BIGINT) AS total_trees
  FROM district_count_history GROUP BY arrondissement, "timestamp")
SELECT arrondissement, "timestamp", total_trees,
       lag(total_trees) OVER (PARTITION BY arrondissement ORDER BY "timestamp") AS previous_total,
       total_trees - lag(total_trees) OVER (PARTITION BY arrondissement ORDER BY "timestamp") AS delta
FROM per
"""
REMARKABLE_RATIO_TREND_SQL = """
WITH d AS (SELECT DISTINCT * FROM remarkable_history),
per AS (SELECT "timestamp", CAST(sum(total_trees) AS BIGINT) AS total_trees,
               CAST(sum(remarkable_trees) AS BIGINT) AS remarkable_trees
        FROM d GROUP BY "timestamp")
SELECT "timestamp", total_trees, remarkable_trees,
       CASE WHEN total_trees <> 0 THEN remarkable_trees / total_trees END AS ratio
FROM per
"""
SPECIES_RANK_CHANGES_SQL = """
WITH per AS (
  SELECT "timestamp", espece, CAST(max("count") AS BIGINT) AS "count"
  FROM species_count_history GROUP BY "timestamp", espece),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY "timestamp" ORDER BY "count" DESC) AS INTEGER) AS "rank"
  FROM per),
snaps AS (
  SELECT "timestamp", lag("timestamp") OVER (ORDER BY "timestamp") AS prev_ts
  FROM (SELECT DISTINCT "timestamp" FROM per))
SELECT r."timestamp", r.espece, r."count", r."rank", p."rank" AS previous_rank,
       CAST(p."rank" - r."rank" AS INTEGER) AS change
FROM ranked r JOIN snaps s ON r."timestamp" = s."timestamp"
LEFT JOIN ranked p ON p."timestamp" = s.prev_ts AND p.espece IS NOT DISTINCT FROM r.espece
"""
HISTORY_RETRY_SNAPSHOTS_SQL = """
WITH s AS (
  SELECT 'district_count_history' AS table_name, "timestamp", count(*) AS rows
  FROM district_count_history GROUP BY "timestamp"
  UNION ALL SELECT 'species_count_history', "timestamp", count(*)
  FROM species_count_history GROUP BY "timestamp"
  UNION ALL SELECT 'height_stats_history', "timestamp", count(*)
  FROM height_stats_history GROUP BY "timestamp"
  UNION ALL SELECT 'remarkable_history', "timestamp", count(*)
  FROM remarkable_history GROUP BY "timestamp"
  UNION ALL SELECT 'location_history', "timestamp", count(*)
  FROM location_history GROUP BY "timestamp"),
l AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY table_name ORDER BY "timestamp") AS previous_timestamp
  FROM s WHERE "timestamp" IS NOT NULL)
SELECT table_name, "timestamp", previous_timestamp, rows FROM l
WHERE "timestamp" - previous_timestamp <= INTERVAL 15 MINUTE
"""
