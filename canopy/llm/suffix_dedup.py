"""Repeated substrings of a fixed length, found by a distributed merge of sorted suffixes.

Sorting every suffix would move each text many times over, so only suffixes
that start at anchors are sorted.  The anchor of a window of ``length`` bytes is
its 16-byte string with the smallest hash: equal windows have the same anchor at
the same place, so a repeat is always met at a shared anchor.  Consecutive
windows with one anchor form a segment, about a third of the windows long.

1. Anchors that occur once in the whole collection can't belong to a repeat and
   are dropped before any text moves.
2. Each batch of documents sorts its remaining suffixes into runs, one for each
   share of the anchors, and sends them front-coded: a suffix holds only what
   differs from the one before.  Of equal segments a run keeps the first.
3. A loser tree merges the runs of a share.  It knows how much of its prefix
   each suffix shares with the last one put out, and compares only from there.
4. Suffixes that share an anchor are now neighbours; their windows are compared
   directly, and each but the first in (doc_id, start) is a repeat.

A passage that very many documents hold would bring all of them to one task in
steps 2 to 4.  The windows at such anchors are spread by their digests instead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.spans import PLACES, later_places, merged, placed, texts_by_id, without_spans
from canopy.llm.work import saved

_ANCHOR = 16
#: Most common anchors that every task gets a copy of: 8 MB of numbers.
_SENT_OUT = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments of a text: hash and position of the anchor, first and last window start."""
    if len(text) < length:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none
    hashes = np.frombuffer(text, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    power, step = _MIX, 1
    while step < _ANCHOR:  # after each step: the hash of twice as many bytes
        hashes = hashes[:-step] * power + hashes[step:]
        power, step = power * power, 2 * step
    hashes = (hashes ^ (hashes >> np.uint64(29))) * _MIX
    hashes ^= hashes >> np.uint64(32)
    # The smallest hash of each window, the leftmost of equal ones: the low half
    # holds the position.
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span, size = length - _ANCHOR + 1, 1
    while 2 * size <= span:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < span:
        low = np.minimum(low[:size - span], low[span - size:])
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    last = np.r_[first[1:], len(at)] - 1
    at = at[first]
    return hashes[at].view(np.int64), at, first, last


def _anchor_keys(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each document's anchors, once each, with how often the batch has them.

    Of the documents of a batch that share an anchor, one stands under the
    anchor's own key; the others, known to repeat, get keys of their own."""
    for batch in batches:
        keys, ids = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for id_, text in zip(batch["id"].to_pylist(), batch["text"]):
            found = anchors(text.as_py(), length)[0]
            keys.append(found)
            ids.append(np.full(len(found), id_, dtype=np.int64))
        key, id_ = np.concatenate(keys), np.concatenate(ids)
        if not len(key):
            continue
        order = np.lexsort((id_, key))
        key, id_ = key[order], id_[order]
        new = np.r_[True, key[1:] != key[:-1]]
        seen = np.diff(np.r_[np.flatnonzero(new), len(key)])[np.cumsum(new) - 1]
        kept = new | np.r_[True, id_[1:] != id_[:-1]]
        own = (id_.view(np.uint64) * _MIX).view(np.int64) ^ key
        yield pa.record_batch({
            "shared": np.where(new, key, own)[kept], "anchor": key[kept], "id": id_[kept],
            "seen": seen[kept].astype(np.int32)})


def _common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:  # a and b agree up to low and differ before high
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_coded(suffixes: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Of each sorted suffix, the length shared with the one before and the rest."""
    before = b""
    for suffix in suffixes:
        n = _common(before, suffix, 0)
        yield n, suffix[n:]
        before = suffix


def merge_runs(runs: list[Iterator[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merge sorted front-coded runs of (shared, rest, payload) with a loser tree.

    Yields (shared with the suffix before, whole suffix, payload).  ``shared[i]``
    is always the prefix that run i's head has in common with the suffix that
    last passed it, so a longer one wins outright and equal ones are compared
    from there on.
    """
    count = len(runs)
    heads: list[bytes | None] = [b""] * count
    shared, payloads = [0] * count, [()] * count

    def advance(i: int) -> None:
        item = next(runs[i], None)
        if item is None:
            heads[i] = None
        else:
            shared[i], rest, payloads[i] = item
            heads[i] = heads[i][:shared[i]] + rest

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = _common(x, y, shared[a])
        winner, loser = (a, b) if x[n:n + 1] <= y[n:n + 1] else (b, a)
        shared[loser] = n
        return winner, loser

    losers = [0] * count
    winners = [0] * count + list(range(count))
    for i in range(count):
        advance(i)
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if count > 1 else 0
    while count and heads[best] is not None:
        yield shared[best], heads[best], payloads[best]
        advance(best)
        node = (best + count) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


_RUN = pa.schema([("share", pa.int32()), ("ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int32())),
                  ("ends", pa.list_(pa.int32())), ("shared", pa.list_(pa.int32())),
                  ("rests", pa.list_(pa.binary())), ("lefts", pa.list_(pa.binary()))])
_RUN_SQL = ("share int, ids array<long>, starts array<int>, ends array<int>, shared array<int>, "
            "rests array<binary>, lefts array<binary>")


def _sorted_runs(batches: Iterator[pa.RecordBatch], length: int, shares: int) -> Iterator[pa.RecordBatch]:
    """Runs of the suffixes at repeated anchors.  A run without ``rests`` lists
    spans already known to repeat."""
    for batch in batches:
        first: dict[tuple[bytes, bytes], tuple[int, int, int]] = {}
        settled: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for id_, text, repeated in zip(batch["id"].to_pylist(), batch["text"], batch["anchors"]):
            text = text.as_py()
            key, at, low, high = anchors(text, length)
            chosen = np.isin(key, repeated.values.to_numpy())
            for k, a, b, c in zip(*(x[chosen].tolist() for x in (key, at, low, high))):
                segment, place = (text[a:c + length], text[b:a]), (id_, a, k % shares)
                held = first.setdefault(segment, place)
                if held[:2] != place[:2]:
                    if place < held:
                        first[segment], place = place, held
                    settled[place[0]].append((place[1] - a + b, place[1] - a + c + length))
        rows = []
        if settled:
            ids, starts, ends = zip(*((i, *span) for i, spans in settled.items() for span in merged(spans)))
            rows.append({"share": ids[0] % shares, "ids": ids, "starts": starts, "ends": ends,
                         "shared": [], "rests": [], "lefts": []})
        runs = sorted(first.items(), key=lambda x: (x[1][2], x[0][0]))
        for share, run in groupby(runs, key=lambda x: x[1][2]):
            run = list(run)
            shared, rests = zip(*front_coded(suffix for (suffix, _), _ in run))
            rows.append({"share": share, "ids": [p[0] for _, p in run], "starts": [p[1] for _, p in run],
                         "ends": [], "shared": shared, "rests": rests, "lefts": [x for (_, x), _ in run]})
        yield pa.RecordBatch.from_pylist(rows, schema=_RUN)


def _repeats(group: list[tuple[bytes, tuple]], length: int) -> Iterator[tuple[int, int, int]]:
    """Spans of windows that stand earlier too, among segments with one anchor."""
    seen: dict[bytes, tuple[int, int]] = {}
    for suffix, (id_, at, left) in sorted(group, key=lambda x: x[1][:2]):
        text, begin, open_ = left + suffix, at - len(left), None
        for i in range(len(text) - length + 1):
            again = seen.setdefault(text[i:i + length], (id_, at)) != (id_, at)
            if again and open_ is None:
                open_ = i
            elif not again and open_ is not None:
                yield id_, begin + open_, begin + i - 1 + length
                open_ = None
        if open_ is not None:
            yield id_, begin + open_, begin + len(text)


def _merged_shares(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeats from the runs of each share; rows arrive sorted by share."""
    def out(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
        ids, starts, ends = zip(*spans) if spans else ((), (), ())
        return pa.record_batch({"id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int32()),
                                "end": pa.array(ends, pa.int32())})

    rows = (row for batch in batches for i in range(batch.num_rows)
            for row in batch.slice(i, 1).to_pylist())
    for _, share in groupby(rows, key=lambda row: row["share"]):
        runs = []
        for row in share:
            if row["rests"]:
                runs.append(zip(row["shared"], row["rests"], zip(row["ids"], row["starts"], row["lefts"])))
            else:
                yield out(list(zip(row["ids"], row["starts"], row["ends"])))
        spans: list[tuple[int, int, int]] = []
        group: list[tuple[bytes, tuple]] = []
        for shared, suffix, place in merge_runs(runs):
            if shared < _ANCHOR:
                if len(group) > 1:
                    spans.extend(_repeats(group, length))
                group = []
            group.append((suffix, place))
        if len(group) > 1:
            spans.extend(_repeats(group, length))
        yield out(spans)


def _common_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The places of all windows at a document's ``anchors``; of equal segments in a
    batch only the first is taken apart, the others are known to repeat."""
    for batch in batches:
        first: dict[bytes, tuple[int, int]] = {}
        settled: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for id_, text, common in zip(batch["id"].to_pylist(), batch["text"], batch["anchors"]):
            text = text.as_py()
            key, _, low, high = anchors(text, length)
            chosen = np.isin(key, common.values.to_numpy())
            for b, c in zip(low[chosen].tolist(), high[chosen].tolist()):
                segment, place = text[b:c + length], (id_, b)
                held = first.setdefault(segment, place)
                if held != place:
                    if place < held:
                        first[segment], place = place, held
                    settled[place[0]].append((place[1], place[1] + len(segment)))
        if settled:
            ids, starts, ends = (np.array(x, dtype=np.int64) for x in zip(
                *((i, *span) for i, spans in settled.items() for span in merged(spans))))
            yield pa.record_batch({
                "high": ids, "low": ~starts, "id": ids, "start": starts.astype(np.int32),
                "end": ends.astype(np.int32), "again": np.ones(len(ids), dtype=bool)})
        ids, starts, digests = [], [], []
        for segment, (id_, begin) in first.items():
            count = len(segment) - length + 1
            ids.extend([id_] * count)
            starts.extend(range(begin, begin + count))
            digests.extend(xxhash.xxh3_128_digest(segment[i:i + length]) for i in range(count))
            if len(ids) > 500_000:
                yield placed(ids, starts, [x + length for x in starts], b"".join(digests))
                ids, starts, digests = [], [], []
        if ids:
            yield placed(ids, starts, [x + length for x in starts], b"".join(digests))


def repeated_anchors(texts: DataFrame, length: int, crowd: int) -> tuple[DataFrame, DataFrame | None]:
    """Each document's anchors that occur again somewhere (id, anchors): those of up to
    ``crowd`` segments, and the commoner ones, if any."""
    seen = texts.mapInArrow(lambda batches: _anchor_keys(batches, length),
                            "shared long, anchor long, id long, seen int")
    times = F.sum("seen").over(Window.partitionBy("shared"))
    repeated = saved(seen.withColumn("times", times).where("times > 1").select(
        "id", "anchor", ((F.col("times") > crowd) & (F.col("shared") == F.col("anchor"))).alias("common")), "anchors")

    def by_id(chosen: DataFrame) -> DataFrame:
        return chosen.groupBy("id").agg(F.collect_list("anchor").alias("anchors"))

    common = repeated.where("common").select("anchor").distinct()
    if common.isEmpty():
        return by_id(repeated), None
    # At most one in ``crowd`` segments has an anchor of its own here, but their number grows
    # with the texts.  Written out, so that an anchor of very many documents can be split.
    common = saved(common, "common-anchors")
    if common.count() <= _SENT_OUT:
        common = F.broadcast(common)
    return (by_id(repeated.join(common, "anchor", "left_anti")),
            by_id(repeated.join(common, "anchor", "left_semi")))


def repeated_spans(texts: DataFrame, length: int = 100, crowd: int = 5_000) -> DataFrame:
    """Spans (id, start, end) of ``texts_by_id`` rows that are covered by ``length``-byte
    strings that also start earlier.

    Anchors of more than ``crowd`` segments are not merged, see above."""
    repeated, common = repeated_anchors(texts, length, crowd)
    shares = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = texts.join(repeated, "id").mapInArrow(
        lambda batches: _sorted_runs(batches, length, shares), _RUN_SQL)
    spans = (runs.repartition("share").sortWithinPartitions("share")
             .mapInArrow(lambda batches: _merged_shares(batches, length), "id long, start int, end int"))
    if common is None:
        return spans
    return spans.union(later_places(texts.join(common, "id").mapInArrow(
        lambda batches: _common_windows(batches, length), PLACES)))


def repeated_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts earlier:
    in a document with a smaller doc_id, or earlier in the same one.

    Strings are compared as UTF-8 bytes, on the texts as they came, and never
    cross documents.  Returns one row per input row: doc_id, n_bytes, n_found,
    n_removed (both the same here), n_spans and kept (bytes).  Missing texts are empty;
    texts shorter than ``length`` stay whole.  Rows with equal doc_id and text count
    as one document.  A row without doc_id comes before all others, and so
    does all but one of different texts with one doc_id.  Other columns are not read.
    """
    texts = texts_by_id(docs)
    return without_spans(texts, repeated_spans(texts, length))
