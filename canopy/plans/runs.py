"""The whole data path as runs that take only what is new and can be repeated.

Topic, landing table, histories and the record of finished steps lie in one folder.
Everything that a run writes stands under the run's own key, so a run that
failed and is made again replaces what it left behind, and steps that it finished
are not made again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.decode import parse_messages
from canopy.plans.jobs import page_ingest, parquet_history_sink, report_job
from canopy.plans.pages import PAGE_ELEMENTS_CTE
from canopy.plans.topic import record_columns
from canopy.sources.history import history_scan
from canopy.sources.landing import landing_scan

_HEADERS = "headers array<struct<key:string,value:binary>>"
MESSAGES = f"value binary, {_HEADERS}, partition int, offset long, run string"
RANGES = "partition int, first long, stop long, run string"


def new_ranges(messages: DataFrame, taken: DataFrame) -> DataFrame:
    """For each topic partition the offsets from ``first`` up to ``stop`` (exclusive) that
    no range in ``taken`` (partition, stop) reaches."""
    ends = messages.groupBy("partition").agg((F.max("offset") + 1).alias("stop"))
    begun = taken.groupBy("partition").agg(F.max("stop").alias("first"))
    return ends.join(begun, "partition", "left").select(
        "partition", F.coalesce("first", F.lit(0)).alias("first"), "stop").where("first < stop")


def in_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages inside ``ranges``, one of those sent twice with equal headers."""
    # One row per topic partition: always small enough to send everywhere.
    rows = messages.join(F.broadcast(ranges.select("partition", "first", "stop")), "partition").where(
        "offset >= first AND offset < stop")
    named = rows.where("headers IS NOT NULL").groupBy("headers").agg(
        F.min_by("value", F.struct("partition", "offset")).alias("value"))
    return named.select("value").unionByName(rows.where("headers IS NULL").select("value"))


def kafka_offsets(ranges: DataFrame, topic: str) -> dict[str, str]:
    """Options for ``topic_scan`` that read just these ranges, a row per partition."""
    rows = ranges.collect()
    text = lambda column: '{"%s": {%s}}' % (topic, ", ".join(f'"{r.partition}": {r[column]}' for r in rows))
    return {"startingOffsets": text("first"), "endingOffsets": text("stop")}


class DataPath:
    """Pages to topic to landing table to histories, under the folder ``root``."""

    STEPS = ("publish", "land", "report")

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def table(self, name: str, schema: str) -> DataFrame:
        return landing_scan(self.spark, f"{self.root}/{name}", schema)

    def _replace(self, rows: DataFrame, name: str, run: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/run={run}")

    def run(self, pages: DataFrame, run_ts: datetime) -> None:
        """Take all pages (page_id, fetched_at, ...) fetched before ``run_ts`` that no earlier
        run took.  A failed step raises, so no later one runs; the same call again goes on there."""
        run = f"{round(run_ts.timestamp() * 1_000_000):017d}"
        done = {r.step for r in self.table("steps", "step string, run string").where(F.col("run") == run).collect()}
        for step in self.STEPS:
            if step not in done:
                getattr(self, step)(pages, run, run_ts)
                self.finish(step, run)

    def finish(self, step: str, run: str) -> None:
        row = self.spark.range(1).select(F.lit(step).alias("step"))
        row.write.mode("append").parquet(f"{self.root}/steps/run={run}")

    def publish(self, pages: DataFrame, run: str, run_ts: datetime) -> None:
        """One message per record of the new pages."""
        taken = self.table("pages", "page_id long, run string")
        new = pages.where(F.col("fetched_at") < F.lit(run_ts)).select("page_id").join(
            taken.where(F.col("run") < run).select("page_id"), "page_id", "left_anti")
        self._replace(new, "pages", run)  # the choice is made once
        chosen = pages.join(self.table("pages", "page_id long, run string").where(F.col("run") == run), "page_id", "left_semi")
        last = self.table("topic", MESSAGES).where(F.col("run") < run).agg(F.max("offset")).first()[0]
        # A row's number inside its partition is the low part of this id.
        place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        page_ingest(chosen, lambda messages: self._replace(messages.select(
            "value", "headers", F.spark_partition_id().alias("partition"),
            (place + (0 if last is None else last + 1)).alias("offset")), "topic", run))

    def land(self, pages: DataFrame, run: str, run_ts: datetime) -> None:
        """Each message that no earlier run landed, up to the end of the topic when the run first came here."""
        messages, ranges = self.table("topic", MESSAGES), self.table("ranges", RANGES)
        if ranges.where(F.col("run") == run).isEmpty():
            self._replace(new_ranges(messages, ranges.where(F.col("run") < run)), "ranges", run)
            ranges = self.table("ranges", RANGES)
        rows = parse_messages(in_ranges(messages, ranges.where(F.col("run") == run)))
        self._replace(rows.withColumn("landed_at", F.lit(run_ts)), "landing", run)

    def landed(self) -> DataFrame:
        from canopy.schemas import LANDED_SCHEMA
        return landing_scan(self.spark, f"{self.root}/landing", LANDED_SCHEMA)

    def report(self, pages: DataFrame, run: str, run_ts: datetime) -> None:
        """The five reports over everything landed so far; each history holds one snapshot per run."""
        report_job(self.landed(), run_ts, parquet_history_sink(f"{self.root}/histories"))

    def history(self, report: str) -> DataFrame:
        return history_scan(self.spark, f"{self.root}/histories/{report}")


# Answer SQL (DuckDB) -----------------------------------------------------

SCHEDULED_RUNS_SQL = f"""
WITH {PAGE_ELEMENTS_CTE},
runs AS (SELECT unnest(generate_series(TIMESTAMP '2024-04-01', TIMESTAMP '2024-09-01', INTERVAL 1 MONTH))
                AT TIME ZONE 'UTC' AS run_ts),
rec AS (SELECT fetched_at, {record_columns()}
        FROM (SELECT fetched_at, CASE WHEN json_type(element) = 'OBJECT' THEN element END AS j
              FROM el WHERE http_status = 200))
SELECT arrondissement, count(*) AS total_trees,
       count(*) FILTER (WHERE remarquable = 'OUI') AS remarkable_trees, run_ts AS "timestamp"
FROM rec JOIN runs ON fetched_at < run_ts GROUP BY run_ts, arrondissement
"""
