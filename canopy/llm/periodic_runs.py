"""Stretches of a text in which the same words come round again and again.

A run is a longest stretch of words with a period: words one period apart are
equal, over at least four periods.  Runs are found with string synchronising
sets.  At every dyadic scale t, some positions are selected by the hashes of
the t words at and after them.  Whether a position is selected depends only on
the 2t words from there on, so inside a run with a period of t to 2t words the
selected positions come round with the period, too:

1. Selected positions with equal context propose the distance to the next such
   position as a period.
2. Each proposal is compared word by word, as far as it holds to both sides.
3. Highly periodic regions are left out of the selection: their periods are too
   small for the scale, and smaller scales have found them.  Periods below the
   first scale are found by comparing the text with itself, shifted.

Selection, contexts and small periods are worked out for many documents at
once: each is followed by a word of its own, which no run can cross.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.work import whole_text

#: Fewest words and periods of a run.
SHORTEST, REPEATS = 6, 4
_FIRST_SCALE = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
_RUNS = "array<struct<start:long,length:long,period:long>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _shifted_matches(words: np.ndarray, period: int) -> np.ndarray:
    """Longest stretches (start, end, period) of REPEATS periods or more, by comparing all words."""
    same = np.r_[False, words[period:] == words[:-period], False]
    turns = np.flatnonzero(same[1:] != same[:-1])
    start, end = turns[::2], turns[1::2] + period
    found = np.stack([start, end, np.full_like(start, period)], axis=1)
    return found[end - start >= REPEATS * period]


def _extended(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``period`` apart are equal."""
    right, last, step = at, len(words) - period, 64
    while right < last:
        stop = min(right + step, last)
        differ = np.flatnonzero(words[right:stop] != words[right + period:stop + period])
        if len(differ):
            right += int(differ[0])
            break
        right, step = stop, 2 * step
    left, step = at, 64
    while left > 0:
        stop = max(left - step, 0)
        differ = np.flatnonzero(words[stop:left] != words[stop + period:left + period])
        if len(differ):
            left = stop + int(differ[-1]) + 1
            break
        left, step = stop, 2 * step
    return left, right + period


def _selected(hashes: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """The synchronising set: positions i where the smallest hash of i to i + scale
    stands at one of both ends; positions in highly periodic regions don't count."""
    keys = hashes.copy()
    if len(periodic):
        steps = np.zeros(len(keys) + 1, dtype=np.int64)
        np.add.at(steps, periodic[:, 0], 1)
        np.add.at(steps, periodic[:, 1] - scale + 1, -1)
        keys[np.cumsum(steps[:-1]) > 0] = _NEVER
    least, width = keys, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    ends = keys[scale:]
    least = np.minimum(least[:len(ends)], ends)
    return np.flatnonzero(((keys[:len(ends)] == least) | (ends == least)) & (least != _NEVER))


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs among ``words`` (equal numbers for equal words) as rows (start, end, period).

    ``longest`` is the length of the longest stretch that a run can cover."""
    longest = len(words) if longest is None else longest
    found = [np.zeros((0, 3), dtype=np.int64)]
    found += [_shifted_matches(words, p) for p in range(1, _FIRST_SCALE) if p < len(words)]
    hashes, scale = _scrambled(words.astype(np.uint64) + np.uint64(1)), 1
    while REPEATS * scale <= longest:
        if scale >= _FIRST_SCALE:
            known = np.concatenate(found)
            periodic = known[(4 * known[:, 2] <= scale) & (known[:, 1] - known[:, 0] >= scale)]
            chosen = _selected(hashes, scale, periodic)
        hashes = _scrambled(hashes[:-scale] * _MIX + hashes[scale:])
        if scale >= _FIRST_SCALE and len(chosen):
            context = hashes[chosen]
            order = np.argsort(context, kind="stable")
            context, at = context[order], chosen[order]
            apart = at[1:] - at[:-1]
            proposed = (context[1:] == context[:-1]) & (apart >= scale) & (apart < 2 * scale)
            pairs = sorted(zip(apart[proposed].tolist(), at[:-1][proposed].tolist()))
            runs, before = [], (0, 0, 0)
            for period, place in pairs:
                if period == before[2] and place + period < before[1]:
                    continue  # inside the stretch just compared
                before = (*_extended(words, place, period), period)
                if before[1] - before[0] >= REPEATS * period:
                    runs.append(before)
            found.append(np.array(runs, dtype=np.int64).reshape(-1, 3))
        scale *= 2
    # A stretch also has the multiples of its period: the smallest counts.
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] - runs[:, 0] >= SHORTEST]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.r_[True, np.any(runs[1:, :2] != runs[:-1, :2], axis=1)][:len(runs)]
    return runs[new]


def _text_runs(texts: list[bytes]) -> tuple[list[list[dict]], list[bytes]]:
    """Each text's runs, and its words without what they repeat."""
    split = [text.split() for text in texts]
    numbers = {word: i for i, word in enumerate(set().union(*split))}
    sizes = np.array([len(words) for words in split], dtype=np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    flat = np.arange(len(numbers), len(numbers) + sizes.sum() + len(split), dtype=np.int64)
    inside = np.ones(len(flat), dtype=bool)
    inside[begins + sizes] = False
    flat[inside] = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), dtype=np.int64)
    runs = find_runs(flat, int(sizes.max(initial=0)))
    # A word goes if any run holds it after that run's first period.
    steps = np.zeros(len(flat) + 1, dtype=np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 1], -1)
    gone = np.cumsum(steps) > 0
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    listed: list[list[dict]] = [[] for _ in texts]
    for doc, (start, end, period) in zip(owner.tolist(), runs.tolist()):
        listed[doc].append({"start": start - int(begins[doc]), "length": end - start, "period": period})
    kept = []
    for doc, (words, begin) in enumerate(zip(split, begins.tolist())):
        if listed[doc]:
            words = [w for w, g in zip(words, gone[begin:begin + len(words)].tolist()) if not g]
        kept.append(b" ".join(words))
    return listed, kept


def periodic_runs(docs: DataFrame, bytes_at_once: int = 4 << 20) -> DataFrame:
    """Runs of each whole text, and the text with every run cut to its first period.

    Words are separated by space, tab, line feed, vertical tab, form feed and
    carriage return, and numbered from 0.  A run has at least 6 words and 4
    periods, ``period`` is its smallest one, and neither neighbouring word
    continues it.  Returns one row per input row: doc_id, runs (start, length,
    period; by start, then period) and collapsed, the kept words joined by one
    space.  Missing and empty texts have no runs and collapse to an empty text.
    Rows are judged one by one, so missing and repeated doc_ids don't matter.
    Other columns are not read.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(np.array([len(t.as_buffer()) for t in batch["text"]], dtype=np.int64))
            first = 0
            while first < batch.num_rows:
                reached = (sizes[first - 1] if first else 0) + bytes_at_once
                stop = max(first + 1, int(np.searchsorted(sizes, reached)))
                part = batch.slice(first, stop - first)
                runs, kept = _text_runs(part["text"].to_pylist())
                yield pa.record_batch({"doc_id": part["doc_id"], "runs": pa.array(runs, _RUN_TYPE),
                                       "collapsed": pa.array(kept, pa.binary()).cast(pa.string())})
                first = stop

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().cast("binary").alias("text"))
    return texts.mapInArrow(search, f"doc_id long, runs {_RUNS}, collapsed string")
