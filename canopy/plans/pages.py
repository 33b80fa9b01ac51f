"""Questions about the API responses: records, errors, coverage and overlap.

A page is successful when its status is 200 and its body is a JSON object
whose ``results`` is an array; element ``pos`` of it holds source row
``page_offset + pos``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.decode import explode_results, page_results, parse_messages
from canopy.functions.flags import utc_date
from canopy.operators.sequence import gaps_in_longs


def successful(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("http_status") == 200) & page_results(F.col("body")).isNotNull())


def explode_pages(pages: DataFrame) -> DataFrame:
    """One row per element of every page's results array, whatever its status."""
    return explode_results(pages, "body", keep=["page_id"]).select(
        "page_id", F.col("pos").cast("int"), "element")


def page_records(pages: DataFrame) -> DataFrame:
    """Elements of successful pages with their source position:
    page_id, page_offset, fetched_at, pos, source_offset, element."""
    # The explode itself gives no rows for a body without a results array, so
    # only the status needs filtering: each body is parsed once.
    rows = explode_results(pages.where(F.col("http_status") == 200), "body",
                           keep=["page_id", "page_offset", "fetched_at"])
    return rows.withColumn("pos", F.col("pos").cast("int")).withColumn(
        "source_offset", F.col("page_offset") + F.col("pos"))


def page_messages(pages: DataFrame) -> DataFrame:
    """The messages a producer publishes: page_id, pos and value as text."""
    return page_records(pages).select("page_id", "pos", F.col("element").alias("value"))


def failed_pages(pages: DataFrame) -> DataFrame:
    """Requests that published nothing: an error status, an unusable body or
    an empty results array, with the reason."""
    res = page_results(F.col("body"))
    reason = (F.when(F.col("http_status") != 200, F.lit("http_error"))
              .when(res.isNull(), F.lit("no_results"))
              .when(F.size(res) == 0, F.lit("empty_results")))
    return pages.select("page_id", "page_offset", "fetched_at", "http_status",
                        reason.alias("reason")).where(F.col("reason").isNotNull())


def page_fetch_errors(pages: DataFrame) -> DataFrame:
    """Requests per UTC day and status, with unusable and empty bodies."""
    res = page_results(F.col("body"))
    return pages.groupBy(utc_date("fetched_at").alias("day"), "http_status").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(res.isNull(), F.lit(1))).alias("unusable"),
        F.count(F.when(F.size(res) == 0, F.lit(1))).alias("empty"))


def page_offset_gaps(pages: DataFrame) -> DataFrame:
    """Runs of source rows that no successful page fetched, between the
    smallest and largest fetched row."""
    return gaps_in_longs(page_records(pages), "source_offset")


def canonical_json(text: Column) -> Column:
    """JSON text in a canonical form: parsed and written back with sorted keys."""
    return F.to_json(F.from_json(text, "variant"))


def page_overlap_audit(pages: DataFrame) -> DataFrame:
    """Source rows fetched by two or more successful pages, with the number
    of distinct versions among the copies."""
    recs = page_records(pages)
    return recs.groupBy("source_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(canonical_json(F.col("element"))).alias("variants")
    ).where(F.col("copies") >= 2)


def record_idbase(element: Column) -> Column:
    """The element's idbase when the element is an object whose idbase is a
    JSON string, else NULL."""
    v = F.from_json(element, "struct<idbase: variant>").getField("idbase")
    return F.when(F.call_function("schema_of_variant", v) == "STRING",
                  F.call_function("variant_get", v, F.lit("$"), F.lit("string")))


def unpublished_records(pages: DataFrame, messages: DataFrame) -> DataFrame:
    """Tree ids in successful pages that no topic message carries."""
    recs = page_records(pages).select("page_id", record_idbase(F.col("element")).alias("idbase"))
    per = recs.where(F.col("idbase").isNotNull()).groupBy("idbase").agg(
        F.count_distinct("page_id").alias("pages"))
    sent = parse_messages(messages).select("idbase").where(F.col("idbase").isNotNull()).distinct()
    return per.join(sent, "idbase", "left_anti")


# Answer SQL (DuckDB) -----------------------------------------------------

# Pages whose body is one JSON object with a results array, and its length.
PAGE_RESULTS_CTE = """
pg AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                       AND json_type(body, '$.results') = 'ARRAY'
                      THEN CAST(json_array_length(body, '$.results') AS BIGINT) END AS n
       FROM tree_pages)
"""

# Elements of every usable page, JSON null elements as NULL.
PAGE_ELEMENTS_CTE = f"""
{PAGE_RESULTS_CTE},
el AS (SELECT page_id, page_offset, fetched_at, http_status, CAST(i AS INTEGER) AS pos,
              CASE WHEN json_type(body, '$.results[' || i || ']') = 'NULL' THEN NULL
                   ELSE CAST(json_extract(body, '$.results[' || i || ']') AS VARCHAR) END AS element
       FROM pg, range(0, coalesce(n, 0)) r(i) WHERE n > 0)
"""

EXPLODE_PAGES_SQL = f"""
WITH {PAGE_ELEMENTS_CTE}
SELECT page_id, pos, element FROM el
"""

PAGE_INGEST_SQL = f"""
WITH {PAGE_ELEMENTS_CTE}
SELECT page_id, pos, element AS value FROM el WHERE http_status = 200
"""

PAGE_FETCH_ERRORS_SQL = f"""
WITH {PAGE_RESULTS_CTE}
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, http_status, count(*) AS pages,
       count(*) FILTER (WHERE n IS NULL) AS unusable, count(*) FILTER (WHERE n = 0) AS empty
FROM pg GROUP BY ALL
"""

PAGE_OFFSET_GAPS_SQL = f"""
WITH {PAGE_RESULTS_CTE},
c AS (SELECT DISTINCT page_offset + i AS p FROM pg, range(0, coalesce(n, 0)) r(i)
      WHERE http_status = 200 AND n > 0),
l AS (SELECT p, lag(p) OVER (ORDER BY p) AS prev FROM c)
SELECT prev + 1 AS gap_start, p - 1 AS gap_end, p - prev - 1 AS size FROM l WHERE p - prev > 1
"""

INCREMENTAL_PAGE_INGEST_SQL = f"""
WITH {PAGE_ELEMENTS_CTE}
SELECT page_offset + pos AS source_offset, arg_min(element, (fetched_at, page_id)) AS value
FROM el WHERE http_status = 200 GROUP BY 1
"""

UNPUBLISHED_RECORDS_SQL = f"""
WITH {PAGE_ELEMENTS_CTE},
rec AS (SELECT page_id, json_extract_string(element, '$.idbase') AS idbase FROM el
        WHERE http_status = 200 AND json_type(element) = 'OBJECT'
          AND json_type(element, '$.idbase') = 'VARCHAR'),
msg AS (SELECT DISTINCT idbase FROM (
  SELECT json_extract_string(j, '$.idbase') AS idbase FROM (
    SELECT CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(try(decode(value)))
                 AND json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END AS j
    FROM tree_messages)) WHERE idbase IS NOT NULL)
SELECT idbase, count(DISTINCT page_id) AS pages FROM rec
WHERE idbase NOT IN (SELECT idbase FROM msg) GROUP BY idbase
"""

# The five report sizes over records published from successful pages.
END_TO_END_RUN_SQL = f"""
WITH {PAGE_ELEMENTS_CTE},
j AS (SELECT CASE WHEN json_type(element) = 'OBJECT' THEN element END AS j FROM el
      WHERE http_status = 200),
r AS (SELECT json_extract_string(j, '$.arrondissement') AS arrondissement,
             json_extract_string(j, '$.espece') AS espece,
             CASE WHEN json_type(j, '$.hauteurenm') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                  THEN 1 END AS h,
             CASE WHEN json_type(j, '$.geo_point_2d') = 'OBJECT'
                   AND json_type(j, '$.geo_point_2d.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                   AND json_type(j, '$.geo_point_2d.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                  THEN 1 END AS located
      FROM j)
SELECT 'trees_by_arrondissement' AS table_name,
       (SELECT count(*) FROM (SELECT arrondissement FROM r GROUP BY 1)) AS rows_written
UNION ALL SELECT 'trees_by_species', least(50, (SELECT count(*) FROM (SELECT espece FROM r GROUP BY 1)))
UNION ALL SELECT 'trees_height_stats',
       (SELECT count(*) FROM (SELECT espece FROM r WHERE h IS NOT NULL GROUP BY 1 HAVING count(*) > 5))
UNION ALL SELECT 'trees_remarkable_stats',
       (SELECT count(*) FROM (SELECT arrondissement FROM r GROUP BY 1))
UNION ALL SELECT 'trees_geo_data', (SELECT count(*) FROM r WHERE located IS NOT NULL)
"""
