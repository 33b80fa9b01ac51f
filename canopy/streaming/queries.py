"""Streaming queries over the topic and the readers of their sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canopy.functions.decode import parse_messages
from canopy.schemas import LANDING_COLUMNS

BATCH_COLUMN = "batch_id"


def _run(writer, available_now: bool = True) -> StreamingQuery:
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the highest batch id per key: the last emitted value of an
    update-mode aggregate written batch by batch."""
    rest = [c for c in df.columns if c not in (*keys, BATCH_COLUMN)]
    last = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), BATCH_COLUMN).alias("last"))
    return last.select(*keys, "last.*").select(*[c for c in df.columns if c != BATCH_COLUMN])


# Landing -----------------------------------------------------------------

def incremental_landing(messages: DataFrame, landing_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append each message's record, with its partition and offset, exactly
    once to ``landing_path`` (a streaming-only folder)."""
    rows = parse_messages(messages, keep=["partition", "offset"])
    writer = (rows.writeStream.format("parquet").option("path", landing_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


# Running aggregates ------------------------------------------------------

def _update_sink(agg: DataFrame, path: str, checkpoint: str,
                 available_now: bool) -> StreamingQuery:
    """Write each batch's updated aggregate rows under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(path, batch_id))

    writer = (agg.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def streaming_district_counts(messages: DataFrame, path: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Running rows per district in checkpointed state; updates per batch."""
    rows = parse_messages(messages)
    agg = rows.groupBy("arrondissement").agg(F.count(F.lit(1)).alias("total_trees"))
    return _update_sink(agg, path, checkpoint, available_now)


def read_district_counts(spark: SparkSession, path: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(path), ["arrondissement"])


def streaming_species_counts(messages: DataFrame, path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Running rows per species in checkpointed state; updates per batch."""
    rows = parse_messages(messages)
    agg = rows.groupBy("espece").agg(F.count(F.lit(1)).alias("count"))
    return _update_sink(agg, path, checkpoint, available_now)


def read_top_species(spark: SparkSession, path: str, k: int = 50) -> DataFrame:
    """The k largest species from the running counts, ties by name, NULL last."""
    counts = latest_per_key(spark.read.parquet(path), ["espece"])
    return counts.orderBy(F.col("count").desc(), F.col("espece").asc_nulls_last()).limit(k)


def read_arrivals_hourly(spark: SparkSession, path: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(path), ["window_start"])


def streaming_dedup_messages(messages: DataFrame, path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """One row per distinct message value: its SHA-256, the earliest copy's
    position and the number of copies.  State that is kept for ever so holds
    a digest and a position per value, not the values."""
    firsts = messages.where(F.col("value").isNotNull()).groupBy(
        F.unhex(F.sha2("value", 256)).alias("digest")).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        F.count(F.lit(1)).alias("copies"))
    agg = firsts.select("digest", F.col("first.partition").alias("first_partition"),
                        F.col("first.offset").alias("first_offset"), "copies")
    return _update_sink(agg, path, checkpoint, available_now)


def read_dedup_messages(spark: SparkSession, path: str, messages: DataFrame) -> DataFrame:
    """The distinct values with their first positions, read from the topic's ``messages``."""
    values = messages.select(F.col("partition").alias("first_partition"), F.col("offset").alias("first_offset"),
                             "value").dropDuplicates(["first_partition", "first_offset"])
    return latest_per_key(spark.read.parquet(path), ["digest"]).join(
        values, ["first_partition", "first_offset"]).select("value", "first_partition", "first_offset", "copies")


# Upsert ------------------------------------------------------------------

_ORDER = ["timestamp", "partition", "offset"]


def streaming_inventory_upsert(messages: DataFrame, table_path: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keep, per tree id, the record of its latest message (by time, then
    partition, then offset) in a table upserted every micro-batch.

    The newest record per tree is kept in checkpointed aggregation state, so
    a late message never replaces a newer one, and each micro-batch emits
    only the trees it changed.  The table is merge-on-read: a batch writes
    its changed trees under its batch id (a replayed batch overwrites its
    own folder), and a reader takes each tree's row from its latest batch.
    A write costs what the batch changed, never a rewrite of the table.
    """
    rows = parse_messages(messages, keep=_ORDER).where(F.col("idbase").isNotNull())
    latest = rows.groupBy("idbase").agg(
        F.max(F.struct(*_ORDER, *[c for c in LANDING_COLUMNS if c != "idbase"])).alias("r"))
    flat = latest.select("idbase", *[F.col(f"r.{c}").alias(c) for c in LANDING_COLUMNS
                                     if c != "idbase"], F.col("r.timestamp").alias("timestamp"))
    return _update_sink(flat, table_path, checkpoint, available_now)


def read_inventory_table(spark: SparkSession, path: str) -> DataFrame:
    """The upserted table: each tree's row from the latest batch that changed it."""
    return latest_per_key(spark.read.parquet(path), ["idbase"]).select(
        *LANDING_COLUMNS, "timestamp")
