"""Approximate queries stay within their stated error bounds; sampling and
the flag model behave as documented."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from canopy.plans import landed as L
from canopy.plans import models as M


def _landed(spark, data_dir):
    return spark.read.parquet(str(data_dir / "sf0.01" / "landed_trees.parquet"))


def test_distinct_estimate_within_five_percent(spark, data_dir):
    landed = _landed(spark, data_dir)
    exact = {r.arrondissement: (r.rows, r.trees) for r in landed.groupBy("arrondissement").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("idbase").alias("trees")).collect()}
    for r in L.approx_distinct_trees(landed).collect():
        rows, trees = exact[r.arrondissement]
        assert r.rows == rows
        assert abs(r.trees_estimate - trees) <= 0.05 * trees


def test_flag_model_beats_chance_on_held_out_trees(spark):
    # Made-up trees: large trunks of one species are flagged remarkable.
    rows = []
    for i in range(3000):
        big = i % 7 == 0
        sp = "alba" if i % 3 else "nigra"
        flag = "OUI" if big and sp == "alba" else "NON"
        rows.append((f"{i:05d}", sp, f"D{i % 5}", 400.0 if big else 60.0 + i % 50,
                     20.0 if big else 8.0, flag))
    df = spark.createDataFrame(rows, "idbase string, espece string, arrondissement string, "
                                     "circonferenceencm double, hauteurenm double, remarquable string")
    assert M.held_out_auc(df) > 0.9
