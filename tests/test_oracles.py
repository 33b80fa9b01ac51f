"""Each query with a SQL statement of its answer agrees with DuckDB, on sf0.01 and odd."""

from __future__ import annotations

import pytest

from canopy import runners as R
from canopy.plans import jobs as J
from canopy.plans import landed as L
from canopy.plans import master as M
from canopy.plans import pages as P
from canopy.plans import series as S
from canopy.plans import trace

from compare import compare, duck

ORACLES = {
    "series_district_totals": S.SERIES_DISTRICT_TOTALS_SQL,
    "series_species_counts": S.SERIES_SPECIES_COUNTS_SQL,
    "series_avg_height": S.SERIES_AVG_HEIGHT_SQL,
    "series_height_range": S.SERIES_HEIGHT_RANGE_SQL,
    "series_remarkable": S.SERIES_REMARKABLE_SQL,
    "series_locations": S.SERIES_LOCATIONS_SQL,
    "latest_district_totals": S.LATEST_DISTRICT_TOTALS_SQL,
    "snapshot_deltas": S.SNAPSHOT_DELTAS_SQL,
    "remarkable_ratio_trend": S.REMARKABLE_RATIO_TREND_SQL,
    "species_rank_changes": S.SPECIES_RANK_CHANGES_SQL,
    "history_retry_snapshots": S.HISTORY_RETRY_SNAPSHOTS_SQL,
    "landing_profile": L.LANDING_PROFILE_SQL,
    "measure_anomalies": L.MEASURE_ANOMALIES_SQL,
    "coordinate_validation": L.COORDINATE_VALIDATION_SQL,
    "district_measure_stats": L.DISTRICT_MEASURE_STATS_SQL,
    "size_class_histogram": L.SIZE_CLASS_HISTOGRAM_SQL,
    "stage_by_species_rollup": L.STAGE_BY_SPECIES_ROLLUP_SQL,
    "district_bounding_boxes": L.DISTRICT_BOUNDING_BOXES_SQL,
    "species_share_by_district": L.SPECIES_SHARE_BY_DISTRICT_SQL,
    "district_species_top5": L.DISTRICT_SPECIES_TOP5_SQL,
    "species_diversity_by_district": L.SPECIES_DIVERSITY_BY_DISTRICT_SQL,
    "grid_density": L.GRID_DENSITY_SQL,
    "duplicate_locations": L.DUPLICATE_LOCATIONS_SQL,
    "site_reuse": L.SITE_REUSE_SQL,
    "street_counts": L.STREET_COUNTS_SQL,
    "species_name_canonical": L.SPECIES_NAME_CANONICAL_SQL,
    "district_name_canonical": L.DISTRICT_NAME_CANONICAL_SQL,
    "genus_species_conflicts": L.GENUS_SPECIES_CONFLICTS_SQL,
    "remarkable_stats_normalized": L.REMARKABLE_STATS_NORMALIZED_SQL,
    "approx_heavy_species": L.APPROX_HEAVY_SPECIES_SQL,
    "replay_overcount": L.REPLAY_OVERCOUNT_SQL,
    "landing_run_sessions": L.LANDING_RUN_SESSIONS_SQL,
    "height_circumference_fit": L.HEIGHT_CIRCUMFERENCE_FIT_SQL,
    "height_imputation": L.HEIGHT_IMPUTATION_SQL,
    "misplaced_trees": L.MISPLACED_TREES_SQL,
    "history_backfill": L.HISTORY_BACKFILL_SQL,
    "species_history_backfill": L.SPECIES_HISTORY_BACKFILL_SQL,
    "tree_master": M.TREE_MASTER_SQL,
    "report_job": J.REPORT_JOB_SQL,
    "history_partition_write": J.HISTORY_PARTITION_WRITE_SQL,
    "history_jdbc_append": J.HISTORY_JDBC_APPEND_SQL,
    "report_sql_append": J.REPORT_SQL_APPEND_SQL,
    "landing_csv_export": J.LANDING_CSV_EXPORT_SQL,
    "explode_pages": P.EXPLODE_PAGES_SQL,
    "page_ingest": P.PAGE_INGEST_SQL,
    "page_fetch_errors": P.PAGE_FETCH_ERRORS_SQL,
    "page_offset_gaps": P.PAGE_OFFSET_GAPS_SQL,
    "incremental_page_ingest": P.INCREMENTAL_PAGE_INGEST_SQL,
    "unpublished_records": P.UNPUBLISHED_RECORDS_SQL,
    "end_to_end_run": P.END_TO_END_RUN_SQL,
    "output_contract": J.OUTPUT_CONTRACT_SQL,
    "record_trace": trace.RECORD_TRACE_SQL,
    "failed_request_recovery": trace.FAILED_REQUEST_RECOVERY_SQL,
    "landing_compaction": trace.LANDING_COMPACTION_SQL,
}


_CONNECTIONS = {}


def _con(folder: str):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


# sf0.01, and the small tables with NULLs, repeated rows and repeated keys.
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, data_dir, name, tables):
    folder = str(data_dir / tables)
    df = getattr(R, name)(spark, folder)
    ok, why = compare(df, _con(folder), ORACLES[name])
    assert ok, f"{name} on {tables}: {why}"


@pytest.mark.parametrize("name", ["replay_overcount", "history_backfill", "page_fetch_errors"])
def test_days_are_utc_in_any_session_zone(spark, data_dir, name):
    folder = str(data_dir / "sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = getattr(R, name)(spark, folder)
        ok, why = compare(df, _con(folder), ORACLES[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ok, f"{name}: {why}"
