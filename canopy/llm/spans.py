"""Cutting byte spans out of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.work import NO_ID, document_id, saved, whole_text

#: What ``placed`` returns: the digest of a span's bytes and its place.
PLACES = "high long, low long, id long, start int, end int, again boolean"


def texts_by_id(docs: DataFrame) -> DataFrame:
    """id, doc_id and text (UTF-8 bytes), where rows with one id have one text.

    The id is the doc_id.  A missing one is a negative number made from the text.
    Where one doc_id has several texts, one of them keeps it and the others
    get such numbers, too, so that nothing found in one text is cut out of another.
    """
    rows = docs.select(document_id().alias("id"), F.col("doc_id").cast("long").alias("doc_id"),
                       whole_text().cast("binary").alias("text"))
    digest = F.xxhash64("text")
    shared = rows.groupBy("id").agg(F.min(digest).alias("first"), F.max(digest).alias("last")) \
        .where("first < last").select("id", "first")
    if shared.isEmpty():
        return rows
    own = F.when(digest > F.col("first"), digest.bitwiseOR(F.lit(NO_ID))).otherwise(F.col("id"))
    return saved(rows.join(shared, "id", "left").select(own.alias("id"), "doc_id", "text"), "texts")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint spans that cover the same positions."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def placed(ids: list[int], starts: list[int], ends: list[int], digests: bytes) -> pa.RecordBatch:
    """One row per span, keyed by its 128-bit digest.  Of equal spans, all but the
    first are settled here: they are joined where they touch and get keys of their
    own, so very common bytes send few rows to their key.  Spans of a text that
    start later must end later."""
    high, low = np.frombuffer(digests, dtype="<i8").reshape(-1, 2).T.copy()
    id_, start, end = (np.array(x, dtype=np.int64) for x in (ids, starts, ends))
    order = np.lexsort((start, id_, low, high))
    again = np.zeros(len(order), dtype=bool)
    a, b = order[:-1], order[1:]
    first = np.r_[True, (high[a] != high[b]) | (low[a] != low[b])]
    leader = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    again[order] = (id_[leader] != id_[order]) | (start[leader] != start[order])
    later = np.flatnonzero(again)
    later = later[np.lexsort((start[later], id_[later]))]
    a, b = later[:-1], later[1:]
    opens = np.r_[True, (id_[a] != id_[b]) | (start[b] > end[a])][:len(later)]
    closes = np.r_[opens[1:], True][:len(later)]
    end[later[opens]] = end[later[closes]]
    kept = np.r_[np.flatnonzero(~again), later[opens]]
    return pa.record_batch({
        "high": np.where(again, id_, high)[kept], "low": np.where(again, ~start, low)[kept], "id": id_[kept],
        "start": start[kept].astype(np.int32), "end": end[kept].astype(np.int32), "again": again[kept]})


def later_places(places: DataFrame) -> DataFrame:
    """Spans (id, start, end) whose bytes also stand earlier: in a smaller id, or before in the same."""
    earlier = F.rank().over(Window.partitionBy("high", "low").orderBy("id", "start")) > 1
    return (places.withColumn("earlier", earlier).where(F.col("again") | F.col("earlier"))
            .select("id", "start", "end"))


def without_spans(texts: DataFrame, spans: DataFrame, min_run: int = 1) -> DataFrame:
    """Remove ``spans`` (id, start, end; they may overlap) from ``texts_by_id`` rows,
    but for runs shorter than ``min_run`` bytes that aren't the whole text.

    Returns one row per input row: doc_id, n_bytes, n_found (bytes in spans),
    n_removed, n_spans (maximal removed runs) and kept, the remaining bytes joined.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, kept = [], []
            for text, cuts in zip(batch["text"], batch["spans"]):
                text, cuts = text.as_py(), cuts.as_py()
                found = merged([(s["start"], s["end"]) for s in cuts]) if cuts else []
                gone = [(a, b) for a, b in found if b - a >= min(min_run, len(text))]
                edges = [0, *(x for span in gone for x in span), len(text)]
                counts.append((len(text), *(sum(b - a for a, b in x) for x in (found, gone)), len(gone)))
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            names = ("n_bytes", "n_found", "n_removed", "n_spans")
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   **{n: pa.array(x, pa.int64()) for n, x in zip(names, zip(*counts) if counts else [()] * 4)},
                                   "kept": pa.array(kept, pa.binary())})

    by_id = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    # Joined as in other steps on ``texts_by_id``, so that Spark shuffles the texts once for all.
    return texts.join(by_id, "id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_found long, n_removed long, n_spans long, kept binary")
