"""Periodic runs against brute force.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from canopy.llm.periodic_runs import find_runs, periodic_runs
from canopy.llm.queries import run_summary


def all_runs(words):
    """(start, length, period) of all runs, comparing every word with every later one."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def sequences(count, seed):
    rnd = random.Random(seed)
    for _ in range(count):
        letters, size, words = rnd.choice([1, 2, 3, 5, 50]), rnd.randrange(150), []
        while len(words) < size:
            cycle = [rnd.randrange(letters) for _ in range(rnd.randrange(1, 25))]
            words += (cycle * rnd.randrange(1, 9))[:rnd.randrange(1, 150)]
        yield words


def test_find_runs():
    for words in sequences(3000, 1):
        got = [(s, e - s, p) for s, e, p in find_runs(np.array(words, dtype=np.int64)).tolist()]
        assert got == all_runs(words)


def test_long_periods():
    rnd = random.Random(2)
    for period in (255, 256, 257, 1000):
        cycle = [rnd.randrange(10_000) for _ in range(period)]
        words = np.array([-1] * 3 + (cycle * 5)[:4 * period + 7] + [-2] * 9)
        assert find_runs(words).tolist() == [[3, 4 * period + 10, period], [len(words) - 9, len(words), 1]]


def texts():
    rnd = random.Random(3)
    join = lambda words: "".join(f"é{w}" + rnd.choice([" ", "\n", "\t\x0b", "  "]) for w in words)
    rows = [(i, join(words)) for i, words in enumerate(sequences(200, 4))]
    return rows + [(300, None), (301, ""), (302, " \n "), (303, "la " * 40_000), (None, "la " * 7), (None, "x y " * 4),
                   (304, "la la " * 5 + "la"), rows[7], rows[7]]


def test_periodic_runs_and_their_summary(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, runs string, start long")
    want, digests = [], []
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 40_000, 1)] if i == 303 else all_runs(words)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        want.append((i, runs, left))
        s, n, p = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        digests.append((i, len(runs), s, n, p, n and 1000 * n // p, sha("".join("%d,%d,%d\n" % r for r in runs)), sha(left)))
    by_id = lambda r: (r[0] is None, r[0], str(r[1:]))
    for size in (1, 500, 1 << 22):
        got = [(r.doc_id, [(x["start"], x["length"], x["period"]) for x in r.runs], r.collapsed)
               for r in periodic_runs(docs, bytes_at_once=size).collect()]
        assert sorted(got, key=by_id) == sorted(want, key=by_id)
    assert sorted(map(tuple, run_summary(docs).collect()), key=by_id) == sorted(digests, key=by_id)
    assert run_summary(docs.limit(0)).count() == 0
