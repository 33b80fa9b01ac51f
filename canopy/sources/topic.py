"""The message topic: a bounded scan, a stream, and publishing.

In production the topic is Kafka, read with Spark's Kafka source.  The
same functions accept ``fmt="parquet"`` to treat a folder of Kafka-shaped
rows as the topic, which is how the stored topic table is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.schemas import MESSAGE_SCHEMA


def topic_scan(spark: SparkSession, topic: str, servers: str | None = None,
               fmt: str = "kafka", path: str | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Every message of the topic, from the earliest offset to the current end."""
    if fmt == "kafka":
        reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic).option("startingOffsets", "earliest")
                  .option("endingOffsets", "latest"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    return spark.read.format(fmt).load(path)


def topic_stream(spark: SparkSession, topic: str, servers: str | None = None,
                 fmt: str = "kafka", path: str | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """The topic as a streaming frame of Kafka frames."""
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic).option("startingOffsets", "earliest"))
    else:
        reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path) if fmt != "kafka" else reader.load()


def topic_publish(messages: DataFrame, topic: str, servers: str | None = None,
                  fmt: str = "kafka", path: str | None = None) -> None:
    """Publish one unkeyed message per row of ``messages`` (value, optional
    headers).  Kafka's writer flushes its producers before the write returns."""
    out = messages.withColumn("key", F.lit(None).cast("binary")).withColumn("topic", F.lit(topic))
    if fmt == "kafka":
        (out.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    else:
        out.write.mode("append").format(fmt).save(path)
