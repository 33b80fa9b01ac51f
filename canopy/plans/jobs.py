"""The batch jobs: landing, reporting, the whole data path, and history writes.

Jobs take their inputs as DataFrames and their outputs as paths or sink
callables, so the same job runs against Kafka and a SQL database in
production and against folders of files in tests.  The report job reads
the landing table in two passes (one aggregate over two grouping sets, and
the located rows) and stores only the aggregates; row counts are observed while
writing rather than recounted after.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.decode import encode_record, parse_messages
from canopy.functions.flags import stamp_run
from canopy.operators.basic import observe_rows, sort_by_measure, top_k
from canopy.plans.pages import page_messages
from canopy.plans.reports import REPORT_NAMES, REPORTS
from canopy.schemas import HISTORY_TABLES, SPARK_TYPE_OF_SQL
from canopy.session import checkpoint_root

INT_MAX = 2147483647

Sink = Callable[[str, DataFrame], None]


class ContractViolation(RuntimeError):
    """A report breaks its table's declared types or widths."""


# Output contract ---------------------------------------------------------

def violations(report: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, violations) for one report: counts above
    the INT range in INT columns, texts longer than VARCHAR widths."""
    checks = []
    for name, sql, width in HISTORY_TABLES[table]:
        if name not in report.columns:
            continue
        if sql == "INT":
            checks.append((name, F.col(name) > INT_MAX))
        elif sql == "VARCHAR" and width:
            checks.append((name, F.char_length(F.col(name)) > width))
    if not checks:
        return report.sparkSession.createDataFrame(
            [], "table_name string, column_name string, violations long")
    agg = report.agg(*[F.count(F.when(cond, F.lit(1))).alias(n) for n, cond in checks])
    long = agg.unpivot([], [n for n, _ in checks], "column_name", "violations")
    return long.select(F.lit(table).alias("table_name"), "column_name", "violations").where(
        F.col("violations") > 0)


def contract_violations(reports: dict[str, DataFrame]) -> DataFrame:
    out = None
    for table, df in reports.items():
        v = violations(df, table)
        out = v if out is None else out.unionByName(v)
    return out


def conform(report: DataFrame, table: str) -> DataFrame:
    """Names, order and stored types of the declared table.  Casts are ANSI,
    so a count that does not fit an INT fails rather than wraps."""
    cols = []
    for name, sql, _ in HISTORY_TABLES[table]:
        cols.append(F.col(name).cast(SPARK_TYPE_OF_SQL[sql]).alias(name))
    return report.select(*cols)


# Landing -----------------------------------------------------------------

LANDING_RUN_COLUMN = "landing_run"


def landing_job(messages: DataFrame, path: str, fmt: str = "parquet",
                options: dict[str, str] | None = None, run_id: str | None = None) -> int:
    """Decode and parse every message and append the records to ``path``.

    Returns the rows written.  An empty topic writes nothing; the emptiness
    check reads at most one message.  With ``run_id`` the rows go to that
    run's partition of the landing folder and replace it, so re-running a
    failed run lands its rows once; without it they are appended.
    """
    records = parse_messages(messages)
    if records.isEmpty():
        return 0
    observed, obs = observe_rows(records, "landing")
    if run_id is None:
        observed.write.format(fmt).options(**(options or {})).mode("append").save(path)
    else:
        (observed.withColumn(LANDING_RUN_COLUMN, F.lit(run_id)).write.format(fmt)
         .options(**(options or {})).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(LANDING_RUN_COLUMN).save(path))
    return int(obs.get["rows"])


# Reports -----------------------------------------------------------------

def parquet_history_sink(root: str) -> Sink:
    """Write each report to ``<root>/<table>``, partitioned by run.

    A run's snapshot replaces that run's partition only, so re-running a run
    that failed half-way leaves one snapshot per table, not two.
    """
    from canopy.sources.history import history_write_run

    def write(table: str, df: DataFrame) -> None:
        history_write_run(df, f"{root.rstrip('/')}/{table}")
    return write


def summary_sets(landed: DataFrame) -> DataFrame:
    """The district and species summaries as one aggregate over two grouping
    sets: Spark expands each row once per set and aggregates partially before
    the shuffle, so one scan of the landing table serves both.  ``_set`` is 1
    for district rows and 2 for species rows.  Per district: rows, rows
    flagged OUI, located rows and those among them whose species or flag is
    wider than its column.  Per species: all rows, and count, mean, max
    and min of the measured heights (NULL heights are skipped).
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    h = F.col("hauteurenm")
    return landed.groupingSets([["arrondissement"], ["espece"]], "arrondissement", "espece").agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("remarquable") == "OUI", F.lit(1))).alias("remarkable_trees"),
        F.count(F.when(located, F.lit(1))).alias("_located"),
        F.count(F.when(located & (F.char_length("espece") > 100), F.lit(1))).alias("_wide_species"),
        F.count(F.when(located & (F.char_length("remarquable") > 10), F.lit(1))).alias("_wide_flags"),
        F.count(h).alias("measured"), F.avg(h).alias("avg_height"),
        F.max(h).alias("max_height"), F.min(h).alias("min_height"))


def split_summaries(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(districts, species) from the grouping-sets aggregate."""
    districts = sets.where(F.col("_set") == 1).select(
        "arrondissement", F.col("rows").alias("total_trees"), "remarkable_trees", "_located",
        "_wide_species", "_wide_flags")
    species = sets.where(F.col("_set") == 2).select(
        "espece", "rows", "measured", "avg_height", "max_height", "min_height")
    return districts, species


def _geo_width_violations(districts: DataFrame) -> DataFrame:
    """Width violations of the located-rows report, counted from the district summary."""
    wide = {"arrondissement": F.when(F.char_length("arrondissement") > 50, F.col("_located")),
            "espece": F.col("_wide_species"), "remarquable": F.col("_wide_flags")}
    agg = districts.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(c) for c, n in wide.items()])
    return agg.unpivot([], list(wide), "column_name", "violations").select(
        F.lit("trees_geo_data").alias("table_name"), "column_name", "violations").where(
        F.col("violations") > 0)


def _reports_and_violations(landed: DataFrame, run_ts: datetime) -> tuple[dict[str, DataFrame], DataFrame]:
    """The five reports and what breaks their declared tables.

    Four reports and all checks come from one aggregate over two grouping sets
    (per district and per species), kept as a checkpoint of a row per district
    and species; the fifth, every located row, is a filtering pass of its own.
    """
    checkpoint_root(landed.sparkSession)
    districts, species = split_summaries(summary_sets(landed).checkpoint())
    reports = {
        "trees_by_arrondissement": stamp_run(districts.select("arrondissement", "total_trees"), run_ts),
        "trees_by_species": stamp_run(
            top_k(species.select("espece", F.col("rows").alias("count")), "count", "espece"), run_ts),
        "trees_height_stats": sort_by_measure(stamp_run(
            species.where(F.col("measured") > 5).select(
                "espece", "avg_height", "max_height", "min_height", F.col("measured").alias("count")), run_ts)),
        "trees_remarkable_stats": stamp_run(
            districts.select("arrondissement", "total_trees", "remarkable_trees"), run_ts),
    }
    bad = contract_violations(reports).unionByName(_geo_width_violations(districts))
    return reports | {"trees_geo_data": REPORTS["trees_geo_data"](landed, run_ts)}, bad


def output_contract(landed: DataFrame, run_ts: datetime) -> DataFrame:
    """Violations of the declared types by the five reports over ``landed``."""
    return _reports_and_violations(landed, run_ts)[1]


def report_job(landed: DataFrame, run_ts: datetime, sink: Sink) -> DataFrame:
    """Compute the five reports with one run time and append each to its table.

    Every report is checked against its declared table before anything is
    written; an empty input writes nothing.  Returns (table_name, rows_written).
    """
    spark = landed.sparkSession
    schema = "table_name string, rows_written long"
    if landed.isEmpty():
        return spark.createDataFrame([], schema)
    reports, violated = _reports_and_violations(landed, run_ts)
    bad = violated.collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name}: {r.violations}" for r in bad)
        raise ContractViolation(f"reports break their declared tables: {detail}")
    written = []
    for name in REPORT_NAMES:
        observed, obs = observe_rows(conform(reports[name], name), name)
        sink(name, observed)
        written.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(written, schema)


# The whole data path -----------------------------------------------------

def page_ingest(pages: DataFrame, publish: Callable[[DataFrame], None]) -> tuple[int, DataFrame]:
    """Publish one unkeyed message per record of every successful page.

    The page id and position travel as message headers.  Returns the number
    of messages published and the pages that published nothing, with why.
    """
    from canopy.plans.pages import failed_pages
    msgs = page_messages(pages).select(
        F.encode("value", "UTF-8").alias("value"),
        F.array(F.struct(F.lit("page_id").alias("key"),
                         F.col("page_id").cast("string").cast("binary").alias("value")),
                F.struct(F.lit("pos").alias("key"),
                         F.col("pos").cast("string").cast("binary").alias("value"))
                ).alias("headers"))
    observed, obs = observe_rows(msgs, "publish")
    publish(observed)
    return int(obs.get["rows"] or 0), failed_pages(pages)


def end_to_end_run(pages: DataFrame, publish: Callable[[DataFrame], None],
                   read_topic: Callable[[], DataFrame], landing_path: str,
                   read_landing: Callable[[], DataFrame], run_ts: datetime,
                   sink: Sink) -> DataFrame:
    """Pages to topic, topic to landing table, landing table to the five
    histories.  Any step that fails raises, so later steps never run."""
    page_ingest(pages, publish)
    landing_job(read_topic(), landing_path)
    return report_job(read_landing(), run_ts, sink)


def encode_records(landed: DataFrame) -> DataFrame:
    """Landed rows serialised back into wire JSON message values."""
    return encode_record(landed)


def history_backfill(landed: DataFrame, path: str) -> None:
    """Write the daily cumulative district history, one partition per day."""
    from canopy.plans.landed import history_backfill_rows
    # A day's rows come together first, so that not every task writes a file for every day.
    (history_backfill_rows(landed).hint("rebalance", "snapshot_day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_day").parquet(path))


def species_history_backfill(landed: DataFrame, path: str) -> None:
    """Write the daily top-species history, one partition per day."""
    from canopy.plans.landed import species_history_rows
    (species_history_rows(landed).hint("rebalance", "snapshot_day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_day").parquet(path))


def sql_history_sink(url: str, properties: dict[str, str] | None = None) -> Sink:
    """Append each report to the SQL table of its name, made with its declared types if absent.

    Each partition commits on its own, so a retried append can add rows twice:
    the SQL history is at-least-once."""
    from canopy.sources.history import declared_column_types, jdbc_append

    def write(table: str, df: DataFrame) -> None:
        jdbc_append(df, url, table, properties, column_types=declared_column_types(table))
    return write


def sql_history_append(report: DataFrame, table: str, url: str,
                       properties: dict[str, str] | None = None) -> int:
    """Check, conform and append one report to its SQL history table.

    Fails before writing when a count overflows INT or a text is wider than
    its column.  Returns the rows appended.
    """
    bad = violations(report, table).collect()
    if bad:
        raise ContractViolation(f"{table} breaks its declared types: {bad}")
    observed, obs = observe_rows(conform(report, table), table)
    sql_history_sink(url, properties)(table, observed)
    return int(obs.get["rows"])


# Answer SQL (DuckDB) -----------------------------------------------------

REPORT_JOB_SQL = """
SELECT 'trees_by_arrondissement' AS table_name,
       (SELECT count(*) FROM (SELECT arrondissement FROM landed_trees GROUP BY 1)) AS rows_written
UNION ALL SELECT 'trees_by_species',
       least(50, (SELECT count(*) FROM (SELECT espece FROM landed_trees GROUP BY 1)))
UNION ALL SELECT 'trees_height_stats',
       (SELECT count(*) FROM (SELECT espece FROM landed_trees WHERE hauteurenm IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 5))
UNION ALL SELECT 'trees_remarkable_stats',
       (SELECT count(*) FROM (SELECT arrondissement FROM landed_trees GROUP BY 1))
UNION ALL SELECT 'trees_geo_data',
       (SELECT count(*) FROM landed_trees WHERE lat IS NOT NULL AND lon IS NOT NULL)
"""

HISTORY_PARTITION_WRITE_SQL = """
SELECT arrondissement, count(*) AS total_trees,
       count(*) FILTER (WHERE remarquable = 'OUI') AS remarkable_trees, t AS "timestamp"
FROM landed_trees,
     (VALUES (TIMESTAMPTZ '2024-09-02 00:00:00+00'), (TIMESTAMPTZ '2024-09-03 00:00:00+00')) v(t)
GROUP BY arrondissement, t
"""

HISTORY_JDBC_APPEND_SQL = """
SELECT arrondissement, CAST(count(*) AS INTEGER) AS total_trees,
       TIMESTAMPTZ '2024-09-02 00:00:00+00' AS "timestamp"
FROM landed_trees GROUP BY arrondissement
"""

# Every row of the five tables after one run, with NULL in the columns that a table lacks.
REPORT_SQL_APPEND_SQL = """
WITH rows AS (
    SELECT 'trees_by_arrondissement' AS table_name, arrondissement, count(*) AS total_trees
    FROM landed_trees GROUP BY arrondissement
    UNION ALL BY NAME
    (SELECT 'trees_by_species' AS table_name, espece, count(*) AS count
     FROM landed_trees GROUP BY espece ORDER BY count DESC, espece ASC NULLS LAST LIMIT 50)
    UNION ALL BY NAME
    SELECT 'trees_height_stats' AS table_name, espece, count(hauteurenm) AS count, avg(hauteurenm) AS avg_height,
           max(hauteurenm) AS max_height, min(hauteurenm) AS min_height
    FROM landed_trees GROUP BY espece HAVING count(hauteurenm) > 5
    UNION ALL BY NAME
    SELECT 'trees_remarkable_stats' AS table_name, arrondissement, count(*) AS total_trees,
           count(*) FILTER (WHERE remarquable = 'OUI') AS remarkable_trees
    FROM landed_trees GROUP BY arrondissement
    UNION ALL BY NAME
    SELECT 'trees_geo_data' AS table_name, lat, lon, arrondissement, espece, hauteurenm AS hauteur, remarquable
    FROM landed_trees WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT table_name, arrondissement, espece, total_trees, remarkable_trees, count, avg_height, max_height,
       min_height, lat, lon, hauteur, remarquable, TIMESTAMPTZ '2024-09-02 00:00:00+00' AS "timestamp"
FROM rows
"""

LANDING_CSV_EXPORT_SQL = """
SELECT * FROM landed_trees
"""

OUTPUT_CONTRACT_SQL = """
WITH d AS (SELECT arrondissement, count(*) AS n,
                  count(*) FILTER (WHERE remarquable = 'OUI') AS k FROM landed_trees GROUP BY 1),
s AS (SELECT espece, count(*) AS n FROM landed_trees GROUP BY 1
      ORDER BY n DESC, espece ASC NULLS LAST LIMIT 50),
h AS (SELECT espece, count(*) AS n FROM landed_trees WHERE hauteurenm IS NOT NULL
      GROUP BY 1 HAVING count(*) > 5),
g AS (SELECT arrondissement, espece, remarquable FROM landed_trees
      WHERE lat IS NOT NULL AND lon IS NOT NULL),
v AS (
  SELECT 'trees_by_arrondissement' AS table_name, 'arrondissement' AS column_name,
         count(*) FILTER (WHERE length(arrondissement) > 50) AS violations FROM d
  UNION ALL SELECT 'trees_by_arrondissement', 'total_trees',
         count(*) FILTER (WHERE n > 2147483647) FROM d
  UNION ALL SELECT 'trees_by_species', 'espece', count(*) FILTER (WHERE length(espece) > 100) FROM s
  UNION ALL SELECT 'trees_by_species', 'count', count(*) FILTER (WHERE n > 2147483647) FROM s
  UNION ALL SELECT 'trees_height_stats', 'espece', count(*) FILTER (WHERE length(espece) > 100) FROM h
  UNION ALL SELECT 'trees_height_stats', 'count', count(*) FILTER (WHERE n > 2147483647) FROM h
  UNION ALL SELECT 'trees_remarkable_stats', 'arrondissement',
         count(*) FILTER (WHERE length(arrondissement) > 50) FROM d
  UNION ALL SELECT 'trees_remarkable_stats', 'total_trees', count(*) FILTER (WHERE n > 2147483647) FROM d
  UNION ALL SELECT 'trees_remarkable_stats', 'remarkable_trees',
         count(*) FILTER (WHERE k > 2147483647) FROM d
  UNION ALL SELECT 'trees_geo_data', 'arrondissement',
         count(*) FILTER (WHERE length(arrondissement) > 50) FROM g
  UNION ALL SELECT 'trees_geo_data', 'espece', count(*) FILTER (WHERE length(espece) > 100) FROM g
  UNION ALL SELECT 'trees_geo_data', 'remarquable', count(*) FILTER (WHERE length(remarquable) > 10) FROM g)
SELECT * FROM v WHERE violations > 0
"""
