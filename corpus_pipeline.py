"""A training corpus from raw documents, stage by stage.

Each stage takes what the one before kept and returns whole documents; the last
returns the text of the mix.

Present doc_ids are expected to be unique, but for repeats of a whole row, of which
one stays.  A document without doc_id is judged by its own text like any other; among
copies, a missing doc_id comes before all others.  ``run`` writes every stage's result to the shared work folder
and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.decontaminate import benchmark_passages
from canopy.llm.exact_dedup import DigestIndex, exact_duplicates
from canopy.llm.mixing import mix_plan, mixed_texts
from canopy.llm.quality import QualityModel
from canopy.llm.queries import cycled_weights
from canopy.llm.simhash import near_duplicates
from canopy.llm.work import ascii_lower, document_id, saved, whole_text
from canopy.session import work_folder
from canopy.sources.tables import read_table


def _named(docs: DataFrame) -> DataFrame:
    """The documents with an id each."""
    return docs.withColumn("doc_id", document_id())


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't among the rejected ones, which come from ``_named`` documents.

    The rejected ids grow with the documents, so they are never broadcast."""
    return docs.join(rejected.select(F.col("doc_id").alias("rejected_id")).hint("merge"),
                     document_id() == F.col("rejected_id"), "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects, with or without doc_id."""
    named = _named(docs)
    scores = saved(QualityModel.train(named).score(named), "quality")
    return _without(docs, scores.where(~F.col("keep")))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each exact text: the one with the largest doc_id, a missing
    one only if no copy has any, and one of rows that are repeated whole."""
    found = exact_duplicates(_named(docs), DigestIndex(spark, work_folder(spark, "digest-index")))
    same = Window.partitionBy(document_id(), F.xxhash64(ascii_lower(whole_text()))).orderBy("doc_id")
    return (_without(docs, found.where(~F.col("kept"))).withColumn("copy_number", F.row_number().over(same))
            .where("copy_number = 1").select(*docs.columns))


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest
    doc_id; a missing one comes before all others."""
    found = near_duplicates(_named(docs), shingle=4, max_bits=4)
    return _without(docs, found.where(F.col("doc_id") != F.col("component_id")))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark, with or without doc_id."""
    found = saved(benchmark_passages(_named(docs), read_table(spark, sf_dir, "benchmark"))
                  .where(F.size("spans") > 0).select("doc_id"), "contaminated")
    return _without(docs, found)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training text: the pieces that the mix draws, as often as it draws them,
    by shard and in their order there."""
    return mixed_texts(docs, mix_plan(docs, cycled_weights))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_quality),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_fingerprints),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
