"""Repeated passages, found as repeated content-defined chunks.

A gear rolling hash over the last 32 bytes decides where a chunk ends: where it
is larger than anywhere nearby.  That depends on the surrounding bytes alone,
not on where the chunk began, so the same passage is cut the same way wherever
it stands, and an insertion changes only the chunks it touches.  Chunks are
compared by 128-bit digest; the first one stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from canopy.llm.spans import PLACES, later_places, placed, texts_by_id, without_spans

#: A fixed random number for each byte value.
GEAR = np.array([int.from_bytes(hashlib.sha256(bytes([b])).digest()[:4], "little")
                 for b in range(256)], dtype=np.uint32)


def chunk_ends(text: bytes, reach: int) -> list[int]:
    """Ends of a text's chunks: more than ``reach`` bytes apart, about twice that on
    average, and never inside a character.  Text without a clear maximum (one
    pattern repeated, say) stays one chunk."""
    data = np.frombuffer(text, dtype=np.uint8)
    n = len(data)
    if n <= 2 * reach:
        return [n] if n else []
    rolled = GEAR[data]
    for step in (1, 2, 4, 8, 16):  # after each step: the hash over twice as many bytes
        longer = rolled.copy()
        longer[step:] += rolled[:-step] << np.uint32(step)
        rolled = longer
    rolled[:-1][data[1:] & 0xC0 == 0x80] = 0
    most, size = rolled, 1  # the largest hash of the next ``reach`` bytes
    while size < reach:
        step = min(size, reach - size)
        most, size = np.maximum(most[:-step], most[step:]), size + step
    here = rolled[reach:n - reach]
    ends = np.flatnonzero((here > most[:n - 2 * reach]) & (here >= most[reach + 1:])) + reach + 1
    return [*ends.tolist(), n]


def _chunks(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    """The places of all chunks."""
    for batch in batches:
        ids, starts, ends, digests = [], [], [], []
        for id_, text in zip(batch["id"].to_pylist(), batch["text"]):
            text = text.as_py()
            last = 0
            for end in chunk_ends(text, reach):
                ids.append(id_)
                starts.append(last)
                ends.append(end)
                digests.append(xxhash.xxh3_128_digest(text[last:end]))
                last = end
        if ids:
            yield placed(ids, starts, ends, b"".join(digests))


def repeated_chunks(docs: DataFrame, reach: int = 12, min_run: int = 64) -> DataFrame:
    """Remove chunks whose content also stands earlier (smaller doc_id, or earlier
    in the same document), where ``min_run`` bytes or more of them follow each other
    or they are the whole text.

    A single short phrase that many writers use is thus left alone inside other
    text, while a short text that stands earlier goes, and a passage of 230 bytes
    or more is found whatever stands around it; up to about 80 bytes at its edges
    share chunks with their surroundings and stay.
    Returns one row per input row: doc_id, n_bytes, n_found (all bytes in repeated
    chunks, in short runs, too), n_removed, n_spans and kept (bytes).  Missing and
    empty texts have nothing to remove.  Rows with equal doc_id and text count as one
    document.  A row without doc_id comes before all others, and so does all but
    one of different texts with one doc_id.  Other columns are not read.
    """
    texts = texts_by_id(docs)
    chunks = texts.select("id", "text").mapInArrow(lambda batches: _chunks(batches, reach), PLACES)
    return without_spans(texts, later_places(chunks), min_run)
