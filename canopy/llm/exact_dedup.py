"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  Each new batch is
reduced to one row per digest, anti-joined with the index by sort-merge (the
index side is read bucket by bucket, without a shuffle) and what is new is
appended.  Everything runs as DataFrame and SQL operations.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.work import ascii_lower, saved, whole_text


class DigestIndex:
    """Digests seen so far, each with the document that stands for it.

    ``path`` is a folder on shared storage; opening it again, in this or a
    later session, continues the same index.  ``buckets`` must stay the same
    over the life of an index; it defaults to the session's shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT)
                      USING parquet CLUSTERED BY (digest) SORTED BY (digest)
                      INTO {self.buckets} BUCKETS LOCATION '{path}'""")

    def entries(self) -> DataFrame:
        """digest, keep_id: one row per distinct text."""
        return self.spark.table(self.table)

    def add(self, batch: DataFrame) -> DataFrame:
        """Append the entries of ``batch`` (digest unique, keep_id) whose digest is new, and return them.

        A repeated call with the same batch adds nothing.
        """
        new = saved(batch.select("digest", "keep_id").join(
            self.entries().select("digest").hint("merge"), "digest", "left_anti"), "new-digests")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
        return new


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of each whole text after lower-casing A-Z."""
    return docs.select("doc_id", F.unhex(F.sha2(ascii_lower(whole_text()), 256)).alias("digest"))


def exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every row of ``docs`` whether it stays, and add the new texts to ``index``.

    Texts are equal when they are identical after lower-casing A-Z; a missing
    text counts as empty.  Of equal texts that the index does not know, the
    row with the largest doc_id stays; a text that it knows from an earlier
    batch keeps its first representative, so all new copies go.  Returns one
    row per input row: doc_id, digest, keep_id, group_size (copies in this
    batch), kept.  An exact repeat of a row that stays is marked kept too, as
    its doc_id is the same; rows without doc_id stay only when the text is new
    and none of its copies has one.  Other columns are not read.
    """
    digests = saved(text_digests(docs), "digests")
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                           F.count(F.lit(1)).alias("group_size"))
    new = index.add(groups).select("digest", F.lit(True).alias("new"))
    # Written out first, so that both sides of the last join are shuffled for it
    # alone: adaptive execution can then split a digest that very many rows share.
    known = saved(groups.select("digest", "group_size").join(index.entries(), "digest")
                  .join(new, "digest", "left"), "known")
    return digests.join(known, "digest").select(
        "doc_id", "digest", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"),
                   F.col("new") & F.col("doc_id").isNull() & F.col("keep_id").isNull(), F.lit(False)).alias("kept"))
