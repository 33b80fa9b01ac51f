"""Small helpers that the operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.session import work_folder

#: The smallest number; with its bit set, a hash stands for a missing doc_id.
NO_ID = -(1 << 63)


def saved(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write a table to the cluster's shared work folder and read it back: the
    lineage ends there, and branches that follow read it instead of redoing it."""
    path = f"{work_folder(df.sparkSession, name)}/table"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(col: str = "text") -> Column:
    """The text, a missing one as empty."""
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; pure ASCII text takes the faster way."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def document_id() -> Column:
    """The doc_id; for a missing one, a negative number made from the text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(whole_text()).bitwiseOR(F.lit(NO_ID)))
