"""Language of web pages: Bayesian fusion of text, markup, address and host.

The text's likelihood under each language comes from character trigrams.  It is
combined with the language that the markup declares, the address's suffix, and
a prior for the host that falls back on its domain and then on all pages.  How
much each source says is itself counted from the pages, by grouped sums of what
their texts suggest; a page never counts as evidence for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.work import saved, whole_text

BUCKETS = 1 << 15
_MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w{1,8};"


def trigrams(text: str) -> np.ndarray:
    """Hashed character trigrams of a lower-cased text, repeats included."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if len(chars) < 3:
        return np.zeros(0, dtype=np.int64)
    hashed = (chars[:-2] * np.uint32(0x9E3779B1) + chars[1:-1]) * np.uint32(0x85EBCA6B) + chars[2:]
    return ((hashed * np.uint32(0xC2B2AE35)) >> np.uint32(17)).astype(np.int64)


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
            held = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
            held += np.bincount(trigrams(text.as_py()), minlength=BUCKETS)
    for lang, held in counts.items():
        at = np.flatnonzero(held)
        yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()),
                               "bucket": at.astype(np.int32), "n": held[at]})


class LanguageModel:
    """Log-probability of each trigram in each language."""

    def __init__(self, languages: list[str], logs: np.ndarray):
        self.languages, self.logs = languages, logs

    @classmethod
    def train(cls, docs: DataFrame) -> LanguageModel:
        """Count trigrams of all rows of ``docs`` (text, lang) that have a language."""
        texts = docs.where(F.col("lang").isNotNull()).select(whole_text().alias("text"), "lang")
        counts = texts.mapInArrow(_language_counts, "lang string, bucket int, n long") \
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
        languages = sorted(counts["lang"].unique())
        if not languages:
            raise ValueError("no text has a language to learn from")
        table = np.full((len(languages), BUCKETS), 0.5)
        table[np.searchsorted(languages, counts["lang"]), counts["bucket"]] += counts["n"]
        return cls(languages, np.log(table / table.sum(axis=1, keepdims=True)))

    def likelihoods(self, text: str, trust: int = 60) -> list[float]:
        """Log-likelihood in each language.  Trigrams overlap and repeat, so a text
        of more than ``trust`` of them counts as that many."""
        found = trigrams(text)
        if not text.strip() or not len(found):
            return [0.0] * len(self.languages)
        return (self.logs[:, found].mean(axis=1) * min(len(found), trust)).tolist()


def _normal(logs: Column) -> Column:
    """Probabilities from log-scores."""
    raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def page_languages(pages: DataFrame, model: LanguageModel, backing: float = 5.0) -> DataFrame:
    """The most probable language of each page.

    ``pages`` has page_id, url and html; other columns are not read.  Each
    level of the host prior, and each other source, counts as ``backing``
    pages of the level behind it.  Returns one row per input row: page_id,
    lang, probability, text_lang (by the text alone), declared (the markup's
    language or NULL) and host (or NULL).  A page without text is judged by
    the other evidence, one without any evidence by how common languages are;
    equal scores go to the language first in code-point order.
    """
    count = len(model.languages)
    each = range(count)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.likelihoods(text.as_py()) for text in batch["text"]]
            columns = {name: batch[name] for name in ("page_id", "host", "declared")}
            yield pa.record_batch(columns | {"text": pa.array(found, pa.list_(pa.float64()))})

    html, url = whole_text("html"), F.lower(whole_text("url"))
    seen = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1).alias("host"),
        F.lower(F.regexp_extract(html, r"""(?is)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,3})\b""", 1)).alias("declared"),
        F.regexp_replace(html, _MARKUP, " ").alias("text"))
    scored = seen.mapInArrow(score, "page_id long, host string, declared string, text array<double>")
    rows = saved(scored.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
                 .withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1))
                 .withColumn("belief", _normal(F.col("text"))), "page-evidence")

    def sums(*keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.array(
            *[F.sum(F.col("belief")[k]) for k in each]).alias("sums"))

    total = sums().first()
    pages_seen, overall = max(total.n, 1), [x or 0.0 for x in total.sums]
    joined = rows
    for key in ("host", "domain", "declared", "suffix"):
        # Written out first: both sides of the join are then shuffled for it alone,
        # and adaptive execution can split a host that very many pages share.
        table = saved(sums(key).select(key, F.struct("n", "sums").alias(f"by_{key}")), f"by-{key}")
        joined = joined.join(table, key)

    def prior(key: str, k: int, behind: Column) -> Column:
        """Share of language k among the key's other pages, backed by the level behind."""
        by, own = F.col(f"by_{key}"), F.col("belief")[k]
        level = (F.greatest(by["sums"][k] - own, F.lit(0.0)) + backing * behind) / (by["n"] - 1 + backing)
        return F.when(F.col(key) == "", behind).otherwise(level)

    def evidence(key: str, k: int) -> Column:
        """Log-probability that a page in language k shows this value of the key."""
        by, own = F.col(f"by_{key}"), F.col("belief")[k]
        level = (F.greatest(by["sums"][k] - own, F.lit(0.0)) + backing * by["n"] / pages_seen) / (
            F.greatest(F.lit(overall[k]) - own, F.lit(0.0)) + backing)
        return F.when(F.col(key) == "", F.lit(0.0)).otherwise(F.log(level))

    fused = F.array(*[
        F.col("text")[k] + evidence("declared", k) + evidence("suffix", k)
        + F.log(prior("host", k, prior("domain", k, F.lit((overall[k] + 0.5) / (pages_seen + 0.5 * count)))))
        for k in each])
    names = F.array(*[F.lit(x) for x in model.languages])

    def best(column: str) -> Column:
        return names[(F.array_position(column, F.array_max(column)) - 1).cast("int")]

    return joined.withColumn("fused", _normal(fused)).select(
        "page_id", best("fused").alias("lang"), F.array_max("fused").alias("probability"),
        best("belief").alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared"),
        F.nullif("host", F.lit("")).alias("host"))
