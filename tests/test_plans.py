"""Physical plans have the shapes the design relies on at scale."""

from __future__ import annotations

from datetime import datetime, timezone
from canopy.plans import jobs as J
from canopy.plans import landed as L

RUN = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _landed(spark, data_dir):
    return spark.read.parquet(str(data_dir / "sf0.01" / "landed_trees.parquet"))


def test_repeated_questions_share_their_scans(spark, data_dir):
    landed = _landed(spark, data_dir)
    assert _plan(L.misplaced_trees(landed)).count("Scan parquet") <= 3
    # The summary behind the checks is stored before they run.
    assert "Scan parquet" not in _plan(J.output_contract(landed, RUN))


def test_name_folding_runs_after_the_first_aggregate(spark, data_dir):
    plan = _plan(L.species_name_canonical(_landed(spark, data_dir)))
    udf_at = plan.index("ArrowEvalPython")
    # The UDF consumes the per-spelling aggregate, which follows the scan.
    assert plan.index("HashAggregate(keys=[espece", udf_at) > udf_at
_FOLDING = {"species_name_canonical", "district_name_canonical", "genus_species_conflicts",
            "remarkable_stats_normalized", "tree_master"}
