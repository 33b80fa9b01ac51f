"""Benchmark passages in training text, found by Wu-Manber multi-pattern search.

The alphabet is words.  Every run of ``window`` consecutive words of a
benchmark item is a pattern (a shorter item is one pattern).  A block of two
words, looked up in the shift table, says how far the search may jump without
missing a pattern; where it says 0, the block's bucket names the patterns that
end in it, and a direct comparison confirms them.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.spans import merged
from canopy.llm.work import whole_text

# Words are runs of a-z, 0-9 and all bytes of non-ASCII characters, after lower-casing A-Z.
_KEPT = (string.ascii_lowercase + string.digits).encode()
_WORD_BYTES = bytes(
    b if b >= 0x80 or b in _KEPT else b + 32 if chr(b) in string.ascii_uppercase else 32
    for b in range(256))

SPANS = "array<struct<start:int,end:int>>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def _blocks(numbers: np.ndarray, size: int) -> np.ndarray:
    """A number for each word (size 1) or pair of neighbouring words (size 2)."""
    return numbers if size == 1 else (numbers[:-1] << 32) + numbers[1:]


class PatternTables:
    """Shift tables and suffix buckets, one pair for each pattern length.

    They are sorted arrays: the blocks of all patterns, how far each lets the search jump,
    and the patterns that end in it, as places in the items' joined words.  Words are
    numbered; those that no item has are all 0.  ``nbytes`` is some six times the text of
    the items, and each different word takes about 100 bytes more."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int):
        self.ids: list[str | None] = []
        self.texts: list[bytes] = []
        self.starts: list[np.ndarray] = []  # of the words of each text, and its end
        self.numbers: dict[bytes, int] = {}
        numbered: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        for item_id, text in items:
            words = words_of(text)
            if words:
                for word in words:
                    self.numbers.setdefault(word, len(self.numbers) + 1)
                numbered[min(window, len(words))].append((len(self.ids), self._numbered(words)))
                self.ids.append(item_id)
                self.texts.append(b" ".join(words))
                self.starts.append(np.cumsum([0, *(len(w) + 1 for w in words)], dtype=np.int32))
        self.tables = []
        for length, found in sorted(numbered.items()):
            block = min(2, length)
            keys, shifts, places = [], [], []
            for item, words in found:
                blocks = _blocks(words, block)
                at = np.arange(len(blocks))
                # A block ends a pattern, but for the first ones: they stand before the first pattern's end.
                shift = np.maximum(length - block - at, 0)
                keys.append(blocks)
                shifts.append(shift.astype(np.int32))
                places.append(np.where(shift == 0, item * (1 << 32) + at - (length - block), -1))
            key, shift, place = map(np.concatenate, (keys, shifts, places))
            order = np.lexsort((shift, key))
            key, shift, place = key[order], shift[order], place[order]
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            # Places of shift 0 come first in each block's stretch.
            self.tables.append((length, block, key[first], shift[first], np.r_[first, len(key)].astype(np.int64), place))

    def _numbered(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.numbers.get, words, repeat(0)), dtype=np.int64, count=len(words))

    def nbytes(self) -> int:
        arrays = [x for table in self.tables for x in table[2:]] + self.starts
        return sum(a.nbytes for a in arrays) + sum(map(len, self.texts))

    def _confirmed(self, words: bytes, length: int, place: int) -> int | None:
        """The item whose words at ``place`` are these, compared directly."""
        item, at = place >> 32, place & 0xFFFFFFFF
        starts = self.starts[item]
        return item if self.texts[item][starts[at]:starts[at + length] - 1] == words else None

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Occurrences as (start, end) word positions, and the items they come from."""
        spans, items = [], set()
        numbers = self._numbered(words)
        if not numbers.any():
            return spans, items
        for length, block, keys, shifts, stretches, places in self.tables:
            if len(words) < length:
                continue
            blocks = _blocks(numbers, block)
            found = np.minimum(np.searchsorted(keys, blocks), len(keys) - 1)
            jumps = np.where(keys[found] == blocks, shifts[found], length - block + 1).tolist()
            at, last = length - block, len(blocks)
            while at < last:
                if jump := jumps[at]:
                    at += jump
                    continue
                start = at - (length - block)
                text = b" ".join(words[start:start + length])
                for place in places[stretches[found[at]]:stretches[found[at] + 1]].tolist():
                    if place < 0:
                        break
                    item = self._confirmed(text, length, place)
                    if item is not None:
                        spans.append((start, start + length))
                        items.add(self.ids[item])
                at += 1
        return spans, items


def _search_part(texts: DataFrame, tables: PatternTables, last: bool) -> DataFrame:
    """Add one part's occurrences to each row; the text goes on while parts follow."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], [], []
            before = zip(batch["spans"], batch["items"])
            for text, (old_spans, old_items) in zip(batch["text"], before):
                words = words_of(text.as_py())
                new_spans, new_items = tables.search(words)
                if len(old_spans):
                    new_spans += [(s["start"], s["end"]) for s in old_spans.as_py()]
                    new_items = new_items | set(old_items.as_py())
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in merged(new_spans)])
                items.append(sorted(x for x in new_items if x is not None))
            columns = {"doc_id": batch["doc_id"], "n_words": pa.array(counts, pa.int64()),
                       "spans": pa.array(spans, _SPAN_TYPE),
                       "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.record_batch(columns if last else columns | {"text": batch["text"]})

    schema = f"doc_id long, n_words long, spans {SPANS}, items array<string>"
    return texts.mapInArrow(search, schema if last else schema + ", text binary")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       part_bytes: int = 16 << 20) -> DataFrame:
    """Where each document repeats ``window`` consecutive words of a benchmark item.

    ``benchmark`` has item_id and text.  Its tables are built and sent out for
    about ``part_bytes`` of benchmark text at a time, however large it is; each
    part is one more pass over the documents.  Returns one row per input row:
    doc_id, n_words, spans (disjoint word positions inside occurrences) and
    items (sorted item_ids, as strings).  Missing and empty texts have no
    words, items without words never occur, and an item without item_id marks
    words but isn't listed.  Other columns are not read.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             whole_text().cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       whole_text().cast("binary").alias("text"),
                       F.array().cast(SPANS).alias("spans"),
                       F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        tables = PatternTables(((r.item_id, bytes(r.text)) for r in chosen.toLocalIterator()),
                               window)
        rows = _search_part(rows, tables, last=part == parts - 1)
    return rows
