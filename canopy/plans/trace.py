"""Following trees and requests through the data path, and compacting what landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.decode import page_results, parse_messages
from canopy.functions.flags import utc_date
from canopy.operators.components import connected_components
from canopy.plans.pages import PAGE_ELEMENTS_CTE, page_records, record_idbase
from canopy.plans.topic import PARSE_MESSAGES_SQL
from canopy.schemas import LANDED_COLUMNS


def record_trace(pages: DataFrame, messages: DataFrame, landed: DataFrame) -> DataFrame:
    """When each tree was first fetched, first sent to the topic and first landed.

    NULL where it never appeared.  The three sources are reduced together, so
    each tree is shuffled once per input partition that holds it."""
    places = {
        "first_fetched_at": page_records(pages).select(
            record_idbase(F.col("element")).alias("idbase"), F.col("fetched_at").alias("at")),
        "first_sent_at": parse_messages(messages, keep=["timestamp"]).select(
            "idbase", F.col("timestamp").alias("at")),
        "first_landed_at": landed.select("idbase", F.col("landed_at").alias("at")),
    }
    seen = None
    for place, rows in places.items():
        rows = rows.where(F.col("idbase").isNotNull()).withColumn("place", F.lit(place))
        seen = rows if seen is None else seen.unionByName(rows)
    return seen.groupBy("idbase").agg(
        *[F.min(F.when(F.col("place") == place, F.col("at"))).alias(place) for place in places])


def failed_request_recovery(polls: DataFrame) -> DataFrame:
    """Each request that failed at first, with all that repeated it.

    Retries form trees: each names the request it repeats.  Requests that lead
    back only to themselves have no first request and are left out."""
    answers = polls.select("poll_id", "source_id", "retry_of", "elapsed_ms", (
        (F.col("http_status") == 200) & page_results(F.col("body")).isNotNull()).alias("good")) \
        .withColumn("good", F.coalesce("good", F.lit(False)))
    known = polls.select(F.col("poll_id").alias("b")).distinct()
    edges = polls.select(F.col("poll_id").alias("a"), F.col("retry_of").alias("b")).join(known, "b")
    roots = connected_components(edges.select("a", "b")).withColumnRenamed("node", "poll_id")
    repeats = edges.select(F.col("a").alias("poll_id"), F.lit(True).alias("repeats")).distinct()
    chains = (answers.join(roots, "poll_id", "left").join(repeats, "poll_id", "left")
              .groupBy(F.coalesce("root", "poll_id").alias("chain")).agg(
                  F.max(F.when(F.col("repeats").isNull(), F.struct("poll_id", "source_id", "good"))).alias("first"),
                  F.count(F.lit(1)).alias("attempts"), F.max("good").alias("recovered"),
                  F.sum("elapsed_ms").alias("waited_ms")))
    return chains.where(~F.col("first.good")).select(
        "first.poll_id", "first.source_id", "attempts", "recovered", "waited_ms")


def compact_landing(landed: DataFrame, path: str) -> None:
    """Write one row for each set of identical landed rows, with how many copies it
    stands for, partitioned by landing day.

    A repeated run replaces the days it holds.  Rebalancing gathers each day
    into few files and still spreads a very large one over several tasks."""
    rows = (landed.groupBy(*LANDED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("landing_day", utc_date("landed_at")))
    (rows.hint("rebalance", "landing_day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("landing_day").parquet(path))


RECORD_TRACE_SQL = f"""
WITH {PAGE_ELEMENTS_CTE},
parsed AS ({PARSE_MESSAGES_SQL}),
seen AS (
    SELECT json_extract_string(element, '$.idbase') AS idbase, fetched_at AS f, NULL AS s, NULL AS l FROM el
    WHERE http_status = 200 AND json_type(element) = 'OBJECT' AND json_type(element, '$.idbase') = 'VARCHAR'
    UNION ALL SELECT idbase, NULL, "timestamp", NULL FROM parsed
    UNION ALL SELECT idbase, NULL, NULL, landed_at FROM landed_trees)
SELECT idbase, min(f) AS first_fetched_at, min(s) AS first_sent_at, min(l) AS first_landed_at
FROM seen WHERE idbase IS NOT NULL GROUP BY idbase
"""

FAILED_REQUEST_RECOVERY_SQL = """
WITH RECURSIVE polls AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN http_status = 200 AND json_type(body) = 'OBJECT'
                       AND json_type(body, '$.results') = 'ARRAY' END, false) AS good FROM source_polls),
chain AS (
    SELECT poll_id AS first_id, poll_id FROM polls
    WHERE retry_of IS NULL OR retry_of NOT IN (SELECT poll_id FROM polls)
    UNION ALL
    SELECT c.first_id, p.poll_id FROM chain c JOIN polls p ON p.retry_of = c.poll_id)
SELECT f.poll_id, f.source_id, count(*) AS attempts, bool_or(p.good) AS recovered,
       CAST(sum(p.elapsed_ms) AS BIGINT) AS waited_ms
FROM chain c JOIN polls f ON f.poll_id = c.first_id JOIN polls p ON p.poll_id = c.poll_id
WHERE NOT f.good GROUP BY f.poll_id, f.source_id
"""

LANDING_COMPACTION_SQL = f"""
SELECT {", ".join(LANDED_COLUMNS)}, CAST(landed_at AS DATE) AS landing_day, count(*) AS copies
FROM landed_trees GROUP BY ALL
"""
