"""Block-stitched ordered scans agree with a plain sequential scan."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from canopy.operators.sequence import gaps_in_longs, previous_max, with_session_start


def test_gaps_across_blocks(spark):
    rnd = random.Random(3)
    values = sorted({rnd.randrange(0, 400) for _ in range(150)})
    df = spark.createDataFrame([(v,) for v in values] * 2, "v long")
    got = sorted(tuple(r) for r in gaps_in_longs(df, "v", block=16).collect())
    want = []
    for a, b in zip(values, values[1:]):
        if b - a > 1:
            want.append((a + 1, b - 1, b - a - 1))
    assert got == want


def test_sessions_across_buckets(spark):
    rnd = random.Random(5)
    base = datetime(2024, 3, 1, tzinfo=timezone.utc)
    times = sorted({base + timedelta(seconds=rnd.randrange(0, 20000 * 60)) for _ in range(300)})
    df = spark.createDataFrame([(t,) for t in times] * 2, "t timestamp")
    want, start, prev = {}, None, None
    for t in times:
        if prev is None or (t - prev).total_seconds() > 1800:
            start = t
        want[t.astimezone(timezone.utc).replace(tzinfo=None)] = start.astimezone(
            timezone.utc).replace(tzinfo=None)
        prev = t
    for bucket in (60, 1800):
        out = with_session_start(df, "t", 30 * 60, bucket_seconds=bucket).collect()
        got = {r.t.replace(tzinfo=None): r.session_start.replace(tzinfo=None) for r in out}
        assert got == want and len(out) == 2 * len(times)


def test_previous_max_across_blocks(spark):
    rnd = random.Random(9)
    rows = [(p, o, rnd.randrange(0, 1000)) for p in range(3) for o in range(200)]
    df = spark.createDataFrame(rows, "p int, o long, v long")
    got = {(r.p, r.o): r.prev_max for r in previous_max(df, ["p"], "o", "v", block=7).collect()}
    for p in range(3):
        best = None
        for o in range(200):
            assert got[(p, o)] == best
            v = rows[p * 200 + o][2]
            best = v if best is None else max(best, v)
