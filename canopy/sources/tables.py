"""Reading the stored tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_pattern(folder: str, name: str) -> str:
    """The path of a table for a file stream.  The table may be one file or a folder of
    files; as a stream, Spark takes a single file only by a pattern, so this is one."""
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"
