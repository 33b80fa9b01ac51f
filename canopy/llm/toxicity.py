"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

The ratios come from all labelled texts by a grouped count; the classifier on
top of them is fitted on a bounded sample of these texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.linear import fit_logistic, probability
from canopy.llm.work import whole_text

GRAM = 5
BUCKETS = 1 << 20


class Grams:
    """Distinct hashed character n-grams of a text, lower-cased."""

    def __init__(self) -> None:
        self.last = np.zeros(BUCKETS, dtype=np.int32)

    def __call__(self, text: str) -> np.ndarray:
        chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        n = len(chars) - GRAM + 1
        if n < 1:
            return np.zeros(0, dtype=np.int64)
        hashed = np.zeros(n, dtype=np.uint32)
        for i in range(GRAM):
            hashed = hashed * np.uint32(0x01000193) + chars[i:i + n]
        hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        found = (hashed >> np.uint32(12)).astype(np.int64)
        # Of equal buckets the last to write its place stays: no sorting needed.
        places = np.arange(n, dtype=np.int32)
        self.last[found] = places
        return found[self.last[found] == places]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each n-gram, all and toxic ones, summed over a whole task."""
    grams, seen = Grams(), np.zeros((2, BUCKETS), dtype=np.int32)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            found = grams(text.as_py())
            seen[0, found] += 1
            seen[1, found] += toxic
    at = np.flatnonzero(seen[0])
    for i in range(0, len(at), 50_000):
        part = at[i:i + 50_000]
        yield pa.record_batch({"bucket": part.astype(np.int32), "texts": seen[0, part].astype(np.int64),
                               "toxic": seen[1, part].astype(np.int64)})


def log_ratios(labelled: DataFrame, smoothing: float = 5.0) -> tuple[np.ndarray, float]:
    """For each n-gram the log of its odds among toxic texts against all, and the toxic share.

    An n-gram never seen has 0.  One number per bucket comes to the driver."""
    total, toxic = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = min(max(toxic / total, 1e-3), 1 - 1e-3) if total else 0.5
    counts = (labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
              .mapInArrow(_counts, "bucket int, texts long, toxic long")
              .groupBy("bucket").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))).toPandas()
    ratios = np.zeros(BUCKETS)
    bad = (counts["toxic"] + smoothing * share) / share
    good = (counts["texts"] - counts["toxic"] + smoothing * (1 - share)) / (1 - share)
    ratios[counts["bucket"]] = np.log(bad / good)
    return ratios, share


class ToxicityModel:
    """Weights of the n-grams; ``train`` makes one, ``score`` applies it."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), bias

    @classmethod
    def train(cls, docs: DataFrame, labels: DataFrame, sample: int = 3000) -> ToxicityModel:
        """Fit on the texts of ``docs`` that ``labels`` (doc_id, toxic 0/1) judges.

        The log-count ratios use every labelled row; the weights use at most
        ``sample`` rows of each label, chosen by a hash of doc_id.  Without
        labels of both kinds every score is the share of toxic rows.
        """
        labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
        texts = docs.select("doc_id", whole_text().alias("text"))
        # Labels grow with the documents, so they are never broadcast.
        ratios, share = log_ratios(texts.join(labels.hint("merge"), "doc_id"))
        features, judged, grams = [], [], Grams()
        for label in (0, 1):
            chosen = labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id")).limit(sample)
            # At most ``sample`` ids: small enough to send everywhere.
            for row in texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toLocalIterator():
                features.append(grams(row.text).astype(np.int32))
                judged.append(label)
        bias = float(np.log(share / (1 - share)))
        if len(set(judged)) < 2:
            return cls(np.zeros(BUCKETS), bias)
        judged = np.array(judged)
        weights, middle = fit_logistic(features, None, judged, BUCKETS, scale=ratios, penalty=1e-3, steps=60)
        # The sample has more toxic rows than the collection: correct the odds.
        return cls(weights, middle + bias - float(np.log(judged.sum() / (1 - judged).sum())))

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and score, 0 to 1, for each row: its whole text alone decides.

        A missing or empty text gets the score of a text without n-grams.
        Other columns are not read.
        """
        weights, bias = self.weights, self.bias

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            grams = Grams()
            for batch in batches:
                margins = [bias + float(weights[grams(text.as_py())].sum()) for text in batch["text"]]
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": probability(np.array(margins, dtype=float))})

        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
        return texts.mapInArrow(score, "doc_id long, score double")
