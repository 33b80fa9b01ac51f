"""Batch entry points: one function per question, taking (spark, folder).

``folder`` holds the stored tables as ``<name>.parquet``.  Each runner
reads what its question needs, calls the plan in ``canopy.plans`` and
returns the result DataFrame without collecting it.  Runners that write
(landing, histories, exports, streams) write under a new folder below the
session's checkpoint root (see ``canopy.session``) and return what they
read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from canopy.plans import landed as L
from canopy.plans import reports as R
from canopy.plans import series as S
from canopy.sources.tables import read_table

# Run time stamped on reports by the batch runners, fixed so reruns agree.
RUN_TS = datetime(2024, 9, 2, 0, 0, 0, tzinfo=timezone.utc)


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_trees")


# Reports -----------------------------------------------------------------

def trees_by_arrondissement(spark: SparkSession, folder: str) -> DataFrame:
    return R.trees_by_arrondissement(_landed(spark, folder), RUN_TS)


def trees_by_species(spark: SparkSession, folder: str) -> DataFrame:
    return R.trees_by_species(_landed(spark, folder), RUN_TS)


def trees_height_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.trees_height_stats(_landed(spark, folder), RUN_TS)


def height_stats_reference_binding(spark: SparkSession, folder: str) -> DataFrame:
    return R.height_stats_reference_binding(_landed(spark, folder), RUN_TS)


def trees_remarkable_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.trees_remarkable_stats(_landed(spark, folder), RUN_TS)


def trees_geo_data(spark: SparkSession, folder: str) -> DataFrame:
    return R.trees_geo_data(_landed(spark, folder), RUN_TS)


# Panel series and snapshot questions ------------------------------------

def series_district_totals(spark: SparkSession, folder: str) -> DataFrame:
    return S.series_district_totals(read_table(spark, folder, "district_count_history"))


def series_species_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.series_species_counts(read_table(spark, folder, "species_count_history"))


def series_avg_height(spark: SparkSession, folder: str) -> DataFrame:
    return S.series_avg_height(read_table(spark, folder, "height_stats_history"))


def series_height_range(spark: SparkSession, folder: str) -> DataFrame:
    return S.series_height_range(read_table(spark, folder, "height_stats_history"))


def series_remarkable(spark: SparkSession, folder: str) -> DataFrame:
    return S.series_remarkable(read_table(spark, folder, "remarkable_history"))


def series_locations(spark: SparkSession, folder: str) -> DataFrame:
    return S.series_locations(read_table(spark, folder, "location_history"))


def latest_district_totals(spark: SparkSession, folder: str) -> DataFrame:
    return S.latest_district_totals(read_table(spark, folder, "district_count_history"))


def snapshot_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return S.snapshot_deltas(read_table(spark, folder, "district_count_history"))


def remarkable_ratio_trend(spark: SparkSession, folder: str) -> DataFrame:
    return S.remarkable_ratio_trend(read_table(spark, folder, "remarkable_history"))


def species_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    return S.species_rank_changes(read_table(spark, folder, "species_count_history"))


def history_retry_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    names = ["district_count_history", "species_count_history", "height_stats_history",
             "remarkable_history", "location_history"]
    return S.history_retry_snapshots({n: read_table(spark, folder, n) for n in names})


def history_unit_break(spark: SparkSession, folder: str) -> DataFrame:
    return S.history_unit_break(read_table(spark, folder, "height_stats_history"))


# Landing-table analyses --------------------------------------------------

def landing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return L.landing_profile(_landed(spark, folder))


def measure_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return L.measure_anomalies(_landed(spark, folder))


def coordinate_validation(spark: SparkSession, folder: str) -> DataFrame:
    return L.coordinate_validation(_landed(spark, folder))


def district_measure_stats(spark: SparkSession, folder: str) -> DataFrame:
    return L.district_measure_stats(_landed(spark, folder))


def size_class_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return L.size_class_histogram(_landed(spark, folder))


def stage_by_species_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return L.stage_by_species_rollup(_landed(spark, folder))


def district_bounding_boxes(spark: SparkSession, folder: str) -> DataFrame:
    return L.district_bounding_boxes(_landed(spark, folder))


def species_share_by_district(spark: SparkSession, folder: str) -> DataFrame:
    return L.species_share_by_district(_landed(spark, folder))


def district_species_top5(spark: SparkSession, folder: str) -> DataFrame:
    return L.district_species_top5(_landed(spark, folder))


def species_diversity_by_district(spark: SparkSession, folder: str) -> DataFrame:
    return L.species_diversity_by_district(_landed(spark, folder))


def grid_density(spark: SparkSession, folder: str) -> DataFrame:
    return L.grid_density(_landed(spark, folder))


def duplicate_locations(spark: SparkSession, folder: str) -> DataFrame:
    return L.duplicate_locations(_landed(spark, folder))


def site_reuse(spark: SparkSession, folder: str) -> DataFrame:
    return L.site_reuse(_landed(spark, folder))


def street_counts(spark: SparkSession, folder: str) -> DataFrame:
    return L.street_counts(_landed(spark, folder))


def species_name_canonical(spark: SparkSession, folder: str) -> DataFrame:
    return L.species_name_canonical(_landed(spark, folder))


def district_name_canonical(spark: SparkSession, folder: str) -> DataFrame:
    return L.district_name_canonical(_landed(spark, folder))


def genus_species_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return L.genus_species_conflicts(_landed(spark, folder))


def remarkable_stats_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return L.remarkable_stats_normalized(_landed(spark, folder))


def approx_height_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return L.approx_height_quantiles(_landed(spark, folder))


def approx_distinct_trees(spark: SparkSession, folder: str) -> DataFrame:
    return L.approx_distinct_trees(_landed(spark, folder))


def approx_heavy_species(spark: SparkSession, folder: str) -> DataFrame:
    return L.approx_heavy_species(_landed(spark, folder))


def replay_overcount(spark: SparkSession, folder: str) -> DataFrame:
    return L.replay_overcount(_landed(spark, folder))


def landing_run_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return L.landing_run_sessions(_landed(spark, folder))


def height_circumference_fit(spark: SparkSession, folder: str) -> DataFrame:
    return L.height_circumference_fit(_landed(spark, folder))


def height_imputation(spark: SparkSession, folder: str) -> DataFrame:
    return L.height_imputation(_landed(spark, folder))


def misplaced_trees(spark: SparkSession, folder: str) -> DataFrame:
    return L.misplaced_trees(_landed(spark, folder))


# Current state, inventory and space --------------------------------------

def current_inventory(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import inventory as I
    return I.current_inventory(_landed(spark, folder))


def tree_master(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import master as M
    return M.tree_master(_landed(spark, folder))


def remarkable_register(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import inventory as I
    return I.remarkable_register(I.current_inventory(_landed(spark, folder)))


def survey_sample(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import inventory as I
    return I.survey_sample(I.current_inventory(_landed(spark, folder)))


def tree_change_log(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import inventory as I
    return I.tree_change_log(_landed(spark, folder))


def neighbor_counts(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import inventory as I
    from canopy.plans import spatial as P
    return P.neighbor_counts(I.current_inventory(_landed(spark, folder)))


def neighbor_components(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import inventory as I
    from canopy.plans import spatial as P
    from canopy.session import checkpoint_root
    checkpoint_root(spark)
    return P.neighbor_components(I.current_inventory(_landed(spark, folder)))


def location_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import inventory as I
    from canopy.plans import models as M
    return M.location_clusters(I.current_inventory(_landed(spark, folder)))


def remarkable_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import inventory as I
    from canopy.plans import models as M
    return M.remarkable_classifier(I.current_inventory(_landed(spark, folder)))


# Topic and pages ---------------------------------------------------------

def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tree_messages")


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tree_pages")


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import topic as T
    return T.parsed_messages(_messages(spark, folder))


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import topic as T
    return T.message_quarantine(_messages(spark, folder))


def json_field_census(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import topic as T
    return T.json_field_census(_messages(spark, folder))


def topic_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import topic as T
    return T.topic_offset_audit(_messages(spark, folder))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import topic as T
    return T.late_messages(_messages(spark, folder))


def message_repair(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import repair
    return repair.message_repair(_messages(spark, folder))


def unlanded_messages(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import topic as T
    return T.unlanded_messages(_messages(spark, folder), _landed(spark, folder))


def explode_pages(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import pages as P
    return P.explode_pages(_pages(spark, folder))


def page_fetch_errors(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import pages as P
    return P.page_fetch_errors(_pages(spark, folder))


def page_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import pages as P
    return P.page_offset_gaps(_pages(spark, folder))


def page_overlap_audit(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import pages as P
    return P.page_overlap_audit(_pages(spark, folder))


def unpublished_records(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import pages as P
    return P.unpublished_records(_pages(spark, folder), _messages(spark, folder))


# Jobs that write ---------------------------------------------------------

# Second run time, for jobs that write two runs.
NEXT_RUN_TS = datetime(2024, 9, 3, 0, 0, 0, tzinfo=timezone.utc)


def _topic_table(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.sources.topic import topic_scan
    return topic_scan(spark, "tree_messages", fmt="parquet",
                      path=f"{folder.rstrip('/')}/tree_messages.parquet")


def landing_job(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import jobs as J
    from canopy.schemas import LANDING_SCHEMA
    from canopy.session import work_folder
    from canopy.sources.landing import landing_scan
    path = work_folder(spark, "landing")
    J.landing_job(_topic_table(spark, folder), path)
    return landing_scan(spark, path, LANDING_SCHEMA)


def report_job(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import jobs as J
    from canopy.session import work_folder
    sink = J.parquet_history_sink(work_folder(spark, "histories"))
    return J.report_job(_landed(spark, folder), RUN_TS, sink)


def output_contract(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import jobs as J
    return J.output_contract(_landed(spark, folder), RUN_TS)


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import jobs as J
    return J.encode_records(_landed(spark, folder))


def page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Publish page records to a file-backed topic and read them back; the pages that
    gave none are reported in a table of their own in the work folder."""
    from pyspark.sql import functions as F
    from canopy.plans import jobs as J
    from canopy.session import work_folder
    from canopy.sources.topic import topic_publish
    path = work_folder(spark, "topic")
    _, failed = J.page_ingest(_pages(spark, folder),
                              lambda msgs: topic_publish(msgs, "tree_pages", fmt="parquet", path=path))
    failed.write.parquet(work_folder(spark, "failed_pages") + "/t")
    topic = spark.read.parquet(path)
    def header(name):
        return F.filter("headers", lambda x: x["key"] == F.lit(name))[0]["value"].cast("string")

    header = {h: header(h) for h in ("page_id", "pos")}
    return topic.select(header["page_id"].cast("long").alias("page_id"),
                        header["pos"].cast("int").alias("pos"),
                        F.col("value").cast("string").alias("value"))


def end_to_end_run(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import jobs as J
    from canopy.schemas import LANDED_SCHEMA, LANDING_SCHEMA
    from canopy.session import work_folder
    from canopy.sources.landing import landing_scan
    from canopy.sources.topic import topic_publish
    from pyspark.sql import functions as F
    topic, landing = work_folder(spark, "topic"), work_folder(spark, "landing")
    sink = J.parquet_history_sink(work_folder(spark, "histories"))

    def read_landing():
        rows = landing_scan(spark, landing, LANDING_SCHEMA)
        return rows.withColumn("landed_at", F.lit(RUN_TS).cast(LANDED_SCHEMA["landed_at"].dataType))

    return J.end_to_end_run(
        _pages(spark, folder),
        lambda msgs: topic_publish(msgs, "tree_pages", fmt="parquet", path=topic),
        lambda: spark.read.parquet(topic), landing, read_landing, RUN_TS, sink)


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import jobs as J
    from canopy.session import work_folder
    path = work_folder(spark, "backfill")
    J.history_backfill(_landed(spark, folder), path)
    return spark.read.parquet(path).select("snapshot_day", "arrondissement", "total_trees",
                                           "remarkable_trees")


def species_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import jobs as J
    from canopy.session import work_folder
    path = work_folder(spark, "species_backfill")
    J.species_history_backfill(_landed(spark, folder), path)
    return spark.read.parquet(path).select("snapshot_day", "rank", "espece", "count")


def history_partition_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the remarkable report for one run, repeat it, then a second run."""
    from canopy.plans import reports as Q
    from canopy.session import work_folder
    from canopy.sources.history import history_scan, history_write_run
    path = work_folder(spark, "remarkable_history")
    landed = _landed(spark, folder)
    for ts in (RUN_TS, RUN_TS, NEXT_RUN_TS):
        history_write_run(Q.trees_remarkable_stats(landed, ts), path)
    return history_scan(spark, path).select("arrondissement", "total_trees",
                                            "remarkable_trees", "timestamp")


def history_jdbc_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the district report to a SQL table in an in-process database."""
    import uuid
    from canopy.plans import jobs as J
    from canopy.plans import reports as Q
    from canopy.sources.history import jdbc_scan
    table = "trees_by_arrondissement"
    url = f"jdbc:derby:memory:canopy_{uuid.uuid4().hex[:12]};create=true"
    report = Q.trees_by_arrondissement(_landed(spark, folder), RUN_TS)
    J.sql_history_append(report, table, url)
    return jdbc_scan(spark, url, table)


def report_sql_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append all five reports to SQL tables in an in-process database and read every table back."""
    import uuid
    from pyspark.sql import functions as F
    from canopy.plans import jobs as J
    from canopy.schemas import HISTORY_TABLES, SPARK_TYPE_OF_SQL
    from canopy.sources.history import jdbc_scan
    url = f"jdbc:derby:memory:canopy_{uuid.uuid4().hex[:12]};create=true"
    written = J.report_job(_landed(spark, folder), RUN_TS, J.sql_history_sink(url))
    types = {name: SPARK_TYPE_OF_SQL[sql] for columns in HISTORY_TABLES.values() for name, sql, _ in columns}
    columns = ["arrondissement", "espece", "total_trees", "remarkable_trees", "count", "avg_height", "max_height",
               "min_height", "lat", "lon", "hauteur", "remarquable", "timestamp"]
    out = spark.createDataFrame([], "table_name string, " + ", ".join(f"`{c}` {types[c]}" for c in columns))
    for row in written.collect():
        table = jdbc_scan(spark, url, row.table_name).withColumn("table_name", F.lit(row.table_name))
        out = out.unionByName(table, allowMissingColumns=True)
    return out


def landing_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.schemas import LANDED_SCHEMA
    from canopy.session import work_folder
    from canopy.sources.landing import csv_append, csv_scan
    path = work_folder(spark, "landing_csv")
    csv_append(_landed(spark, folder), path)
    return csv_scan(spark, path, LANDED_SCHEMA)


def inventory_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every landing day into a stored inventory, then the last day again."""
    from pyspark.sql import functions as F
    from canopy.functions.flags import utc_date
    from canopy.plans import inventory as I
    from canopy.session import work_folder
    landed, path = _landed(spark, folder), work_folder(spark, "inventory")
    last_day = landed.agg(F.max(utc_date("landed_at"))).first()[0]
    I.merge_inventory(landed, path)
    I.merge_inventory(landed.where(utc_date("landed_at") == F.lit(last_day)), path)
    return I.read_inventory(spark, path)


# Streams -----------------------------------------------------------------
# Each stream reads the stored topic table of ``folder`` as a file stream,
# runs to the end of the available data, then runs again from its
# checkpoint, which must add nothing, and returns what its sink holds.

def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.sources.tables import table_pattern
    from canopy.sources.topic import topic_stream
    return topic_stream(spark, "tree_messages", fmt="parquet", path=table_pattern(folder, "tree_messages"))


def _twice(start) -> None:
    for _ in range(2):
        start()


def incremental_landing(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.session import work_folder
    from canopy.streaming import queries as Z
    out, ck = work_folder(spark, "stream_landing"), work_folder(spark, "ck")
    _twice(lambda: Z.incremental_landing(_topic_stream(spark, folder), out, ck))
    return spark.read.parquet(out)


def streaming_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.session import work_folder
    from canopy.streaming import queries as Z
    land, bad, ck = (work_folder(spark, "stream_landing"), work_folder(spark, "quarantine"),
                     work_folder(spark, "ck"))
    _twice(lambda: Z.streaming_quarantine(_topic_stream(spark, folder), land, bad, ck))
    return spark.read.parquet(bad).drop(Z.BATCH_COLUMN)


def streaming_district_counts(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.session import work_folder
    from canopy.streaming import queries as Z
    out, ck = work_folder(spark, "district_counts"), work_folder(spark, "ck")
    _twice(lambda: Z.streaming_district_counts(_topic_stream(spark, folder), out, ck))
    return Z.read_district_counts(spark, out)


def streaming_top_species(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.session import work_folder
    from canopy.streaming import queries as Z
    out, ck = work_folder(spark, "species_counts"), work_folder(spark, "ck")
    _twice(lambda: Z.streaming_species_counts(_topic_stream(spark, folder), out, ck))
    return Z.read_top_species(spark, out)


def streaming_arrivals_hourly(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.session import work_folder
    from canopy.streaming import queries as Z
    out, ck = work_folder(spark, "arrivals"), work_folder(spark, "ck")
    _twice(lambda: Z.streaming_arrivals_hourly(_topic_stream(spark, folder), out, ck))
    return Z.read_arrivals_hourly(spark, out)


def streaming_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.session import work_folder
    from canopy.streaming import queries as Z
    out, ck = work_folder(spark, "dedup"), work_folder(spark, "ck")
    _twice(lambda: Z.streaming_dedup_messages(_topic_stream(spark, folder), out, ck))
    return Z.read_dedup_messages(spark, out, _messages(spark, folder))


def streaming_inventory_upsert(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.session import work_folder
    from canopy.streaming import queries as Z
    out, ck = work_folder(spark, "tree_table"), work_folder(spark, "ck")
    _twice(lambda: Z.streaming_inventory_upsert(_topic_stream(spark, folder), out, ck))
    return Z.read_inventory_table(spark, out)


# Tracing and upkeep ------------------------------------------------------

def record_trace(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import trace
    return trace.record_trace(read_table(spark, folder, "tree_pages"),
                              read_table(spark, folder, "tree_messages"), _landed(spark, folder))


def failed_request_recovery(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import trace
    return trace.failed_request_recovery(read_table(spark, folder, "source_polls"))


def _publish_answers(spark: SparkSession, folder: str, table: str, restarts: bool, **names: str) -> DataFrame:
    """Publish the rows in a stored request log, read as a stream, then run again from
    the checkpoint, which must add nothing.  ``names`` maps a log's own column names."""
    from pyspark.sql import functions as F
    from canopy.session import work_folder
    from canopy.sources.tables import table_pattern
    from canopy.streaming.cycles import page_stream_ingest as ingest
    topic, position, ck = (work_folder(spark, name) for name in ("topic", "position", "ck"))
    answers = (spark.readStream.schema(read_table(spark, folder, table).schema)
               .parquet(table_pattern(folder, table)).withColumnsRenamed(names))
    if "source_id" not in answers.columns:
        answers = answers.withColumn("source_id", F.lit(0).cast("long"))
    _twice(lambda: ingest(answers, topic, position, ck, restarts))
    return spark.read.parquet(topic)


def incremental_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each row of the paged source once, from a saved position up to the end of the data."""
    return _publish_answers(spark, folder, "tree_pages", restarts=False, page_id="poll_id",
                            page_offset="row_offset", fetched_at="requested_at").select("source_offset", "value")


def page_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each row of the polled sources once per reading; a new reading follows the end of the data."""
    return _publish_answers(spark, folder, "source_polls", restarts=True).select(
        "source_id", "cycle", "source_offset", "value")


def source_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the changes between full readings and the inventory they lead to; return the changes."""
    from canopy.plans import cycles
    from canopy.session import work_folder
    feed, inventory = work_folder(spark, "changes") + "/t", work_folder(spark, "inventory") + "/t"
    cycles.source_change_feed(read_table(spark, folder, "source_polls")).write.parquet(feed)
    changes = spark.read.parquet(feed)
    cycles.apply_changes(None, changes).write.parquet(inventory)
    return changes


def landing_compaction(spark: SparkSession, folder: str) -> DataFrame:
    from canopy.plans import trace
    from canopy.schemas import LANDED_COLUMNS
    from canopy.session import work_folder
    path = work_folder(spark, "landing_compact")
    trace.compact_landing(_landed(spark, folder), path)
    return spark.read.parquet(path).select(*LANDED_COLUMNS, "landing_day", "copies")


def scheduled_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the data path on the first day of each month, each run taking the pages fetched since."""
    from canopy.plans.runs import DataPath
    from canopy.session import work_folder
    path = DataPath(spark, work_folder(spark, "data_path"))
    for month in range(4, 10):
        path.run(_pages(spark, folder), datetime(2024, month, 1, tzinfo=timezone.utc))
    return path.history("trees_remarkable_stats")


def daily_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the landing days before the last ones, then these one by one, the last one twice."""
    from pyspark.sql import functions as F
    from canopy.functions.flags import utc_date
    from canopy.plans import daily
    from canopy.session import work_folder
    landed, path = _landed(spark, folder), work_folder(spark, "daily_sums")
    day = utc_date("landed_at")
    late = [r.day for r in landed.select(day.alias("day")).distinct().orderBy(F.desc("day")).limit(2).collect()]
    daily.take_in(landed.where(~day.isin(late)) if late else landed, path)
    for d in (*late, *late[:1]):
        daily.take_in(landed.where(day == F.lit(d)), path)
    return daily.all_reports(daily.current_reports(spark, path))


def sql_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish two report runs, each made twice, to an in-process database and read the panels from it."""
    import uuid
    from pyspark.sql import functions as F
    from canopy.plans import dashboard
    url = f"jdbc:derby:memory:canopy_{uuid.uuid4().hex[:12]};create=true"
    landed = _landed(spark, folder)
    for month in (6, 9):
        run_ts = datetime(2024, month, 1, tzinfo=timezone.utc)
        for _ in range(2):
            dashboard.publish_run(landed.where(F.col("landed_at") < F.lit(run_ts)), run_ts, url)
    return dashboard.panel_rows(spark, url)
