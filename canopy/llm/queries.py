"""The operators applied to the tables of a folder, one function per question."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.chunk_dedup import repeated_chunks
from canopy.llm.decontaminate import benchmark_passages
from canopy.llm.exact_dedup import DigestIndex, exact_duplicates
from canopy.llm.language import LanguageModel, page_languages
from canopy.llm.line_dedup import LineIndex, without_repeated_lines
from canopy.llm.mixing import mix_plan, words_by_shard, words_taken
from canopy.llm.periodic_runs import periodic_runs
from canopy.llm.prefix_trie import list_digests, prefix_trie
from canopy.llm.quality import QualityModel
from canopy.llm.simhash import near_duplicates
from canopy.llm.suffix_dedup import repeated_substrings
from canopy.llm.token_counts import token_counts
from canopy.llm.toxicity import ToxicityModel
from canopy.session import work_folder
from canopy.sources.tables import read_table


def cycled_weights(sources: list[str | None]) -> list[float]:
    """Weights 5, 2, 1, repeating."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sources))]


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that a mix of 1.5 times the collection takes, in all and by shard."""
    plan = mix_plan(read_table(spark, folder, "documents"), cycled_weights, share=1.5, most=2.0)
    return plan.withColumn("by_shard", words_by_shard()).select(
        "doc_id", "size", "source_size", "target", words_taken("by_shard").alias("taken"), "by_shard")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4096."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts(read_table(spark, folder, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = benchmark_passages(read_table(spark, folder, "documents"),
                               read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"),
                      lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the copy of its text that stays."""
    index = DigestIndex(spark, work_folder(spark, "digest-index"))
    found = exact_duplicates(read_table(spark, folder, "documents"), index)
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def _with_digest(cut: DataFrame) -> DataFrame:
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def document_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that 100-byte repeats of earlier text cover."""
    return _with_digest(repeated_substrings(read_table(spark, folder, "documents"), 100))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document in chunks that already stand earlier."""
    return _with_digest(repeated_chunks(read_table(spark, folder, "documents")))


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that already stand in one with a smaller doc_id."""
    docs = read_table(spark, folder, "documents")
    index = LineIndex(spark, work_folder(spark, "line-index"))
    index.add(docs)
    return without_repeated_lines(docs, index).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from three quarters of the labels.

    A document is held out when the CRC-32 of its id leaves 2 on division by 4."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = read_table(spark, folder, "labels").where(~held_out)
    return ToxicityModel.train(docs, known).score(docs).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each web page, with trigrams learnt from the documents."""
    return page_languages(read_table(spark, folder, "pages"),
                          LanguageModel.train(read_table(spark, folder, "documents")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learnt from heuristic labellers."""
    docs = read_table(spark, folder, "documents")
    return QualityModel.train(docs).score(docs)


def run_summary(docs: DataFrame) -> DataFrame:
    """For each document its number of periodic runs, the longest one (the first of
    equal ones), and digests of all runs and of the text without their repeats."""
    found = periodic_runs(docs)
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length")))), F.lit(0))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length",
        "longest.period", F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every beginning that conversations have, what storing it once would save, and a
    digest of the conversations that are no longer than it."""
    trie = prefix_trie(turns, conversations)
    ending = list_digests(trie.ends, "end_key", "conv_id")
    return trie.nodes.join(ending, "end_key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
