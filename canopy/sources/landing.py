"""The landing table on files: append, scan, and a lossless CSV form.

The default landing format is Parquet.  CSV with a header per part file
is supported for readers that expect it; ``LOSSLESS_CSV`` are the options
that keep NULL apart from the empty string, keep padding, commas, quotes
and line breaks, NaN and microsecond timestamps.  NULL is written as ``\\N``.  In
texts a line feed is ``\\n``, a carriage return ``\\r`` and a backslash ``\\b``, so no
text reads back as NULL, and every record is one line: Spark splits large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

LOSSLESS_CSV_WRITE = {
    "header": "true", "nullValue": "\\N", "escape": '"', "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT, "emptyValue": '""',
}
LOSSLESS_CSV_READ = {
    "header": "true", "nullValue": "\\N", "escape": '"', "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT, "emptyValue": "", "mode": "PERMISSIVE",
    "enforceSchema": "false",
}


#: Characters that would end a line or start an escape, and how they are written; the backslash is read last.
_ESCAPES = [("\n", "\\n"), ("\r", "\\r"), ("\\", "\\b")]


def _text_columns(df: DataFrame, steps: list[tuple[str, str]]) -> DataFrame:
    """Replace characters in all text columns."""
    columns = []
    for f in df.schema:
        column = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            for old, new in steps:
                column = F.replace(column, F.lit(old), F.lit(new))
        columns.append(column.alias(f.name))
    return df.select(*columns)


def landing_append(df: DataFrame, path: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> None:
    """Append rows to the landing folder."""
    df.write.mode("append").format(fmt).options(**(options or {})).save(path)


def csv_append(df: DataFrame, path: str, options: dict[str, str] | None = None) -> None:
    """Append header CSV part files."""
    marked = _text_columns(df, _ESCAPES[::-1])
    landing_append(marked, path, "csv", {**LOSSLESS_CSV_WRITE, **(options or {})})


def csv_scan(spark: SparkSession, path: str, schema: T.StructType,
             options: dict[str, str] | None = None) -> DataFrame:
    """Read header CSV part files with a declared schema, never inferred.

    A folder that does not exist yet reads as empty.
    """
    reader = spark.read.schema(schema).options(**{**LOSSLESS_CSV_READ, **(options or {})})
    try:
        return _text_columns(reader.option("pathGlobFilter", "part-*.csv").csv(path),
                             [(written, read) for read, written in _ESCAPES])
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def landing_scan(spark: SparkSession, path: str, schema: T.StructType | str,
                 fmt: str = "parquet") -> DataFrame:
    """Read the landing folder; a folder not written yet reads as empty."""
    if fmt == "csv":
        return csv_scan(spark, path, schema)
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
