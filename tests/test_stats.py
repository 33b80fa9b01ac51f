"""Exact medians agree with a sort of every value, odd and even counts, ties."""

from __future__ import annotations

import random
import statistics

from canopy.operators.stats import exact_median


def test_exact_median_brute_force(spark):
    rnd = random.Random(13)
    rows = []
    for g in range(6):
        n = rnd.randrange(1, 60)
        for _ in range(n):
            # Made-up coordinates: clustered values, repeats, a far outlier, an infinity.
            v = rnd.choice([2.35 + rnd.random() * 0.01, 2.3512, 0.0, 48.8, float("inf")])
            rows.append((f"k{g}", v))
    rows.append((None, 1.0))
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.m for r in exact_median(df, ["k"], "v", "m").collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    want = {k: statistics.median(vs) for k, vs in groups.items()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k] or abs(got[k] - want[k]) < 1e-12, k
