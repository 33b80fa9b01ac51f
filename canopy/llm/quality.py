"""Text quality without labels: heuristic labellers, weighed by expectation-maximisation.

Each labeller looks at one symptom of junk and votes good, bad or not at all.
How far each can be trusted is estimated from how their votes agree over the
whole collection; the resulting posteriors then train a linear scorer on hashed
features, which judges every text, those without votes too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.linear import fit_logistic, probability
from canopy.llm.work import saved, whole_text

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_MARKS = b"#$%&*+<=>@\\^_`{|}~"
_MARK_RUNS = re.compile(b"[" + re.escape(_MARKS) + b"]+")

#: Per labeller: the symptom, votes good up to the first bound and bad from the second.
LABELLERS = {
    "marks": (0.002, 0.02),       # share of characters that are symbols
    "littered": (0.03, 0.3),      # runs of symbols for each word
    "shouting": (0.08, 0.3),      # share of letters that are capitals A-Z
    "exclaiming": (0.002, 0.02),  # share of characters that are ! or ?
    "stuttering": (0.02, 0.15),   # share of words equal to the one before
    "monotony": (0.6, 0.85),      # share of words that occurred before
    "run_on": (0.1, 0.5),         # words a stop must close, over 100
}
BUCKETS = 1 << 12
#: Character classes: letters by case, digits and the other bytes as they are.
_SHAPES = bytes(65 if b in _UPPER else 97 if b in _LETTERS else 48 if 48 <= b < 58 else b for b in range(256))


def symptoms(text: bytes) -> list[float]:
    """How strongly a text shows what each labeller looks at; 0 for an empty text.

    Shares are taken of 100 characters and 20 words at least: one odd word in a
    short text says little."""
    size, words = max(100, len(text)), text.split()
    letters = len(text) - len(text.translate(None, _LETTERS))
    count = max(20, len(words))
    stops = text.count(b".") + text.count(b"!") + text.count(b"?") + text.count(b"\n")
    return [(len(text) - len(text.translate(None, _MARKS))) / size,
            len(_MARK_RUNS.findall(text)) / count,
            (len(text) - len(text.translate(None, _UPPER))) / max(80, letters),
            (text.count(b"!") + text.count(b"?")) / size,
            sum(map(eq, words, islice(words, 1, None))) / count,
            (len(words) - len(set(words))) / count,
            count / (1 + stops) / 100]


def votes(text: bytes) -> str:
    """A character per labeller: g(ood), b(ad) or - for no vote.  Nobody votes on an empty text."""
    if not text.strip():
        return "-" * len(LABELLERS)
    return "".join("g" if x <= good else "b" if x >= bad else "-"
                   for x, (good, bad) in zip(symptoms(text), LABELLERS.values()))


def weigh_votes(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Posterior that a text with these votes is good, by expectation-maximisation.

    Estimates, for good and bad texts apart, how often each labeller gives each
    vote.  It starts from the assumption that one bad vote makes a bad text."""
    names = sorted(patterns)
    n = np.array([patterns[p] for p in names], dtype=float)
    given = np.array([[[v == c for c in "gb-"] for v in p] for p in names], dtype=float)
    good = np.array([0.1 if "b" in p else 0.9 if "g" in p else 0.5 for p in names])
    for _ in range(rounds if names else 0):
        logs = []
        for share in (good, 1 - good):
            weight = n * share
            chance = (np.einsum("p,plv->lv", weight, given) + 0.1) / (weight.sum() + 0.3)
            logs.append(np.log((weight.sum() + 1) / (n.sum() + 2)) + np.einsum("plv,lv->p", given, np.log(chance)))
        good = probability(logs[0] - logs[1])
    return dict(zip(names, good.tolist()))


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed buckets and values: 4-grams of character classes by frequency, and the
    level of each symptom."""
    shapes = np.frombuffer(b" " + text.translate(_SHAPES) + b"   ", dtype=np.uint8).astype(np.uint32)
    hashed = np.zeros(len(shapes) - 3, dtype=np.uint32)
    for i in range(4):
        hashed = hashed * np.uint32(0x01000193) + shapes[i:i + len(hashed)]
    counts = np.bincount(((hashed * np.uint32(0x85EBCA6B)) >> np.uint32(20)).astype(np.int64), minlength=BUCKETS)
    at = np.flatnonzero(counts)
    levels = [(i * 1009 + int(min(x, 2.0) * 20) * 37 + 11) % BUCKETS for i, x in enumerate(symptoms(text))]
    return np.r_[at, levels], np.r_[np.sqrt(counts[at] / len(hashed)), np.ones(len(levels))]


class QualityModel:
    """``train`` makes one from texts alone, ``score`` applies it."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    @classmethod
    def train(cls, docs: DataFrame, sample: int = 6000) -> QualityModel:
        """Weigh the labellers over all rows; fit the scorer on at most ``sample`` of them.

        The sample has up to half of its rows from texts that are likelier bad,
        chosen by a hash of doc_id.  An empty table gives a model that scores
        every text 0.5.
        """
        def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch({"doc_id": batch["doc_id"],
                                       "votes": pa.array([votes(t.as_py()) for t in batch["text"]], pa.string())})

        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().cast("binary").alias("text"))
        voted = saved(texts.mapInArrow(vote, "doc_id long, votes string"), "votes")
        # At most 3 ** 7 patterns, however many texts.
        good = weigh_votes({r.votes: r["count"] for r in voted.groupBy("votes").count().collect()})
        rows: list[tuple[np.ndarray, np.ndarray]] = []
        labels: list[float] = []
        for side in ([p for p in good if good[p] < 0.5], [p for p in good if good[p] >= 0.5]):
            chosen = voted.where(F.col("votes").isin(side)).orderBy(F.xxhash64("doc_id")).limit(sample // 2)
            for row in texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toLocalIterator():
                rows.append(features(bytes(row.text)))
                labels.append(good[row.votes])
        if not rows:
            return cls(np.zeros(BUCKETS), 0.0)
        return cls(*fit_logistic([r[0] for r in rows], [r[1] for r in rows], np.array(labels), BUCKETS,
                                 steps=200, rate=0.1))

    def judge(self, text: bytes) -> float:
        at, values = features(text)
        return float(probability(self.bias + self.weights[at] @ values))

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id, quality (0 to 1, higher is better) and keep (0.5 or more) of each row.

        Missing and empty texts have nothing to keep: quality 0.  Other columns
        are not read.
        """
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = (t.as_py() for t in batch["text"])
                scores = [self.judge(t) if t.strip() else 0.0 for t in texts]
                yield pa.record_batch({"doc_id": batch["doc_id"], "quality": pa.array(scores, pa.float64())})

        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().cast("binary").alias("text"))
        return texts.mapInArrow(score, "doc_id long, quality double").withColumn("keep", F.col("quality") >= 0.5)
