"""Queries without a SQL statement: checked by brute force or by their laws."""

from __future__ import annotations

import json
import math
from collections import defaultdict

from pyspark.sql import functions as F

from canopy import runners as R
from canopy.plans.landed import CITY_BOX


def _canonical(value):
    """A parsed JSON value with every number as a float, dumped with sorted keys."""
    def norm(v):
        if isinstance(v, bool) or v is None or isinstance(v, str):
            return v
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, list):
            return [norm(x) for x in v]
        return {k: norm(x) for k, x in v.items()}
    return json.dumps(norm(value), sort_keys=True)


def test_page_overlap_audit_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    pages = spark.read.parquet(f"{folder}/tree_pages.parquet").collect()
    covering = defaultdict(list)
    for p in pages:
        if p.http_status != 200 or p.body is None:
            continue
        try:
            doc = json.loads(p.body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
            continue
        for pos, el in enumerate(doc["results"]):
            covering[p.page_offset + pos].append(_canonical(el))
    want = {k: (len(v), len(set(v))) for k, v in covering.items() if len(v) >= 2}
    got = {r.source_offset: (r.copies, r.variants)
           for r in R.page_overlap_audit(spark, folder).collect()}
    assert got == want


def test_history_unit_break(spark, data_dir):
    out = R.history_unit_break(spark, str(data_dir / "sf0.01"))
    snaps = (out.groupBy("timestamp", "unit").agg(
        F.percentile_approx("avg_height_m", 0.5).alias("median"),
        F.max(F.col("unit_break").cast("int")).alias("brk")).orderBy("timestamp").collect())
    units = [s.unit for s in snaps]
    assert set(units) <= {"cm", "m"}
    # After restating, every snapshot's typical mean height is a plausible height in m.
    assert all(s.median is None or s.median < 60 for s in snaps)
    # A break is marked exactly where a metre snapshot follows a centimetre one.
    for prev, cur in zip(snaps, snaps[1:]):
        assert bool(cur.brk) == (prev.unit == "cm" and cur.unit == "m")
    assert out.count() == spark.read.parquet(
        str(data_dir / "sf0.01" / "height_stats_history.parquet")).count()


def test_location_clusters(spark, data_dir):
    out = R.location_clusters(spark, str(data_dir / "sf0.01"))
    rows = out.collect()
    assert len({r.idbase for r in rows}) == len(rows)
    assert len({r.cluster for r in rows}) == 12
    current = R.current_inventory(spark, str(data_dir / "sf0.01"))
    assert len(rows) == current.where("lon = lon AND lat = lat AND NOT isnan(lon) AND NOT isnan(lat)").count()
    b = CITY_BOX
    inside = [r for r in rows if b["lon_min"] <= r.lon <= b["lon_max"] and b["lat_min"] <= r.lat <= b["lat_max"]]
    assert 0 < len(inside) < len(rows)  # trees outside the box are in a cluster too
    # Clusters are compact: a tree is nearer its own centre than the average
    # tree is to the other centres.
    centres = {r.cluster: (r.centre_lon, r.centre_lat) for r in rows}
    kx = math.cos(math.radians(47.3))
    def d(a, c):
        return math.hypot((a[0] - c[0]) * kx, a[1] - c[1])
    rows = inside
    own = sum(d((r.lon, r.lat), centres[r.cluster]) for r in rows) / len(rows)
    other = sum(d((r.lon, r.lat), c) for r in rows for k, c in centres.items()
                if k != r.cluster) / (len(rows) * (len(centres) - 1))
    assert own < other / 3


def test_classifier_scores_after_metrics_were_observed(spark, data_dir):
    from canopy.operators.basic import observe_rows
    rows, seen = observe_rows(spark.range(3))
    rows.collect()
    assert seen.get["rows"] == 3
    assert R.remarkable_classifier(spark, str(data_dir / "sf0.001")).where("score between 0 and 1").count() > 0
