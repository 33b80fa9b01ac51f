"""Sources that are read over and over: their cycles, and what changed between two readings.

A reader asks a source for the row after the last one it got.  A good answer
(status 200, one JSON object with a ``results`` array) without elements is the
end of the data: it ends a cycle, and the next one starts at the first row.
``polls`` hold one request each: poll_id, source_id, requested_at, row_offset,
http_status and body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.decode import explode_results, page_results
from canopy.functions.flags import utc_date
from canopy.plans.pages import canonical_json, record_idbase
from canopy.session import checkpoint_root


def _asked() -> Column:
    return F.struct("requested_at", "poll_id")


def usable_answers(polls: DataFrame) -> DataFrame:
    """Requests with a usable answer, with ``elements``, the rows it holds."""
    return polls.where(F.col("http_status") == 200).select(
        "source_id", "poll_id", "requested_at", "row_offset", "body",
        F.size(page_results(F.col("body"))).alias("elements")).where(F.col("elements") >= 0)


def good_answers(polls: DataFrame) -> DataFrame:
    """Usable answers with ``cycle``, which is 1 plus the source's earlier ends.

    Ends are listed by source and day, so that no task holds all requests of a
    source and each list is as short as a day's readings."""
    answers = usable_answers(polls).withColumn("day", utc_date("requested_at"))
    days = answers.groupBy("source_id", "day").agg(
        F.collect_list(F.when(F.col("elements") == 0, _asked())).alias("ends"))
    before = Window.partitionBy("source_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("ended", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
    passed = F.size(F.filter("ends", lambda end: end < _asked()))
    return answers.join(days, ["source_id", "day"]).withColumn(
        "cycle", (F.lit(1) + F.col("ended") + passed).cast("int")).drop("day", "ends", "ended")


def first_copies(answers: DataFrame) -> DataFrame:
    """One row per source, cycle and source row that an answer covers, with the
    element of the cycle's earliest answer: source_id, cycle, source_offset, value."""
    rows = explode_results(answers, "body", keep=["source_id", "cycle", "row_offset", "requested_at", "poll_id"])
    return rows.groupBy("source_id", "cycle", (F.col("row_offset") + F.col("pos")).alias("source_offset")).agg(
        F.min_by("element", _asked()).alias("value"))


def source_change_feed(polls: DataFrame) -> DataFrame:
    """Trees added, removed or changed from one complete reading of a source to the next.

    An unfinished reading is ignored, since it would make every tree not yet
    reached look removed, and so is one without trees.  Of several records with
    one id in a reading, the one on the last row counts.  A record has changed
    when its parsed JSON differs, whatever its row.
    Returns source_id, cycle, idbase, change and value (NULL when removed).
    """
    checkpoint_root(polls.sparkSession)
    answers = good_answers(polls)
    ended = answers.where(F.col("elements") == 0).select("source_id", "cycle")
    trees = (first_copies(answers.join(ended, ["source_id", "cycle"], "left_semi"))
             .withColumn("idbase", record_idbase(F.col("value"))).where(F.col("idbase").isNotNull())
             .groupBy("source_id", "cycle", "idbase").agg(F.max_by("value", "source_offset").alias("value"))
             .checkpoint())
    turns = trees.select("source_id", "cycle").distinct().withColumn(
        "turn", F.row_number().over(Window.partitionBy("source_id").orderBy("cycle")))
    # Each record stands for its own reading and, as the old state, for the next.
    # One grouping then pairs them, without joining the readings.
    none = F.lit(None).cast("string")
    states = trees.join(turns, ["source_id", "cycle"]).select("source_id", "idbase", F.inline(F.array(
        F.struct("turn", F.col("value").alias("new"), none.alias("old")),
        F.struct((F.col("turn") + 1).alias("turn"), none.alias("new"), F.col("value").alias("old")))))
    pairs = states.groupBy("source_id", "idbase", "turn").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    same = canonical_json(F.col("new")).eqNullSafe(canonical_json(F.col("old")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~same, "changed"))
    # The state after the last reading has no turn of its own and falls away here.
    return pairs.withColumn("change", change).where(F.col("change").isNotNull()).join(
        turns, ["source_id", "turn"]).select("source_id", "cycle", "idbase", "change", F.col("new").alias("value"))


def apply_changes(inventory: DataFrame | None, changes: DataFrame) -> DataFrame:
    """An inventory (source_id, idbase, cycle, value) after later changes, all cycles in order."""
    steps = changes.select("source_id", "idbase", "cycle", "value", (F.col("change") == "removed").alias("gone"))
    if inventory is not None:
        steps = steps.unionByName(inventory.withColumn("gone", F.lit(False)))
    last = steps.groupBy("source_id", "idbase").agg(
        F.max_by(F.struct("cycle", "value", "gone"), "cycle").alias("last"))
    return last.where(~F.col("last.gone")).select("source_id", "idbase", "last.cycle", "last.value")


# Answer SQL (DuckDB) -----------------------------------------------------

_CYCLE_ROWS_CTE = """
polls AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                    AND json_type(body, '$.results') = 'ARRAY'
                   THEN CAST(json_array_length(body, '$.results') AS BIGINT) END AS n FROM source_polls),
cycles AS (
    SELECT *, CAST(1 + coalesce(count(*) FILTER (WHERE n = 0) OVER (
        PARTITION BY source_id ORDER BY requested_at, poll_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS cycle FROM polls),
cycle_rows AS (
    SELECT source_id, cycle, row_offset + i AS source_offset,
           arg_min(json_extract(body, '$.results[' || i || ']'), (requested_at, poll_id)) AS value
    FROM cycles, range(0, coalesce(n, 0)) r(i) WHERE n > 0 GROUP BY ALL)
"""

PAGE_STREAM_INGEST_SQL = f"""
WITH {_CYCLE_ROWS_CTE}
SELECT source_id, cycle, source_offset, CAST(value AS VARCHAR) AS value FROM cycle_rows
"""

SOURCE_CHANGE_FEED_SQL = f"""
WITH {_CYCLE_ROWS_CTE},
trees AS (
    SELECT source_id, cycle, json_extract_string(value, '$.idbase') AS idbase,
           CAST(arg_max(value, source_offset) AS VARCHAR) AS value
    FROM cycle_rows SEMI JOIN (SELECT source_id, cycle FROM cycles WHERE n = 0) USING (source_id, cycle)
    WHERE json_type(value) = 'OBJECT' AND json_type(value, '$.idbase') = 'VARCHAR' GROUP BY ALL),
turns AS (SELECT *, lag(cycle) OVER (PARTITION BY source_id ORDER BY cycle) AS before
          FROM (SELECT DISTINCT source_id, cycle FROM trees)),
new AS (SELECT t.*, before FROM trees t JOIN turns USING (source_id, cycle)),
old AS (SELECT u.source_id, u.cycle, t.idbase, t.value
        FROM trees t JOIN turns u ON u.source_id = t.source_id AND u.before = t.cycle)
SELECT coalesce(n.source_id, o.source_id) AS source_id, coalesce(n.cycle, o.cycle) AS cycle,
       coalesce(n.idbase, o.idbase) AS idbase,
       CASE WHEN o.idbase IS NULL THEN 'added' WHEN n.idbase IS NULL THEN 'removed' ELSE 'changed' END AS change,
       n.value
FROM new n FULL JOIN old o ON n.source_id = o.source_id AND n.cycle = o.cycle AND n.idbase = o.idbase
WHERE n.value IS DISTINCT FROM o.value
"""
