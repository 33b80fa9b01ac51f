"""Reports kept current day by day, from stored sums instead of the whole landing table.

Each landing day leaves one small table: per district and per species the counts and
sums that the reports are made of.  A new day reads its own rows only, and
the reports add up what the days left.  No species is dropped on the way, since one that
is rare every day can still be common over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.flags import utc_date
from canopy.operators.basic import top_k
from canopy.sources.landing import landing_scan

DAY_COLUMN = "landing_day"
SUMS = ("arrondissement string, espece string, is_species boolean, total long, remarkable long, measured long, "
        "height_sum double, max_height double, min_height double, landing_day date")


def take_in(landed: DataFrame, path: str) -> None:
    """Store the sums of the landing days (UTC) in ``landed``, which holds all rows of each.
    A day that is there already is replaced."""
    h = F.col("hauteurenm")
    sums = (landed.withColumn(DAY_COLUMN, utc_date("landed_at"))
            .groupingSets([[DAY_COLUMN, "arrondissement"], [DAY_COLUMN, "espece"]], DAY_COLUMN, "arrondissement", "espece")
            .agg((F.grouping("arrondissement") == 1).alias("is_species"), F.count(F.lit(1)).alias("total"),
                 F.count(F.when(F.col("remarquable") == "OUI", F.lit(1))).alias("remarkable"),
                 F.count(h).alias("measured"), F.sum(h).alias("height_sum"), F.max(h).alias("max_height"),
                 F.min(h).alias("min_height")))
    # A day's sums stand together: one file for each.
    (sums.hint("rebalance", DAY_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY_COLUMN).parquet(path))


def current_reports(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The district, species, height and remarkable reports over all days taken in, without run time."""
    sums = landing_scan(spark, path, SUMS)
    districts = sums.where("NOT is_species").groupBy("arrondissement").agg(
        F.sum("total").alias("total_trees"), F.sum("remarkable").alias("remarkable_trees"))
    species = sums.where("is_species").groupBy("espece").agg(
        F.sum("total").alias("total"), F.sum("measured").alias("count"),
        (F.sum("height_sum") / F.sum("measured")).alias("avg_height"),
        F.max("max_height").alias("max_height"), F.min("min_height").alias("min_height"))
    return {
        "trees_by_arrondissement": districts.select("arrondissement", "total_trees"),
        "trees_by_species": top_k(species.select("espece", F.col("total").alias("count")), "count", "espece"),
        "trees_height_stats": species.where("count > 5").select("espece", "count", "avg_height", "max_height", "min_height"),
        "trees_remarkable_stats": districts,
    }


def all_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """The rows of all reports in one table; columns that a report lacks are NULL."""
    out = None
    for name, report in reports.items():
        rows = report.withColumn("table_name", F.lit(name))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select("table_name", "arrondissement", "espece", "total_trees", "remarkable_trees", "count",
                      "avg_height", "max_height", "min_height")


# Answer SQL (DuckDB) -----------------------------------------------------

DAILY_REPORT_REFRESH_SQL = """
SELECT 'trees_by_arrondissement' AS table_name, arrondissement, NULL::VARCHAR AS espece, count(*) AS total_trees,
       NULL::BIGINT AS remarkable_trees, NULL::BIGINT AS count, NULL::DOUBLE AS avg_height,
       NULL::DOUBLE AS max_height, NULL::DOUBLE AS min_height
FROM landed_trees GROUP BY arrondissement
UNION ALL BY NAME
(SELECT 'trees_by_species' AS table_name, espece, count(*) AS count FROM landed_trees
 GROUP BY espece ORDER BY count DESC, espece ASC NULLS LAST LIMIT 50)
UNION ALL BY NAME
SELECT 'trees_height_stats' AS table_name, espece, count(hauteurenm) AS count, avg(hauteurenm) AS avg_height,
       max(hauteurenm) AS max_height, min(hauteurenm) AS min_height
FROM landed_trees GROUP BY espece HAVING count(hauteurenm) > 5
UNION ALL BY NAME
SELECT 'trees_remarkable_stats' AS table_name, arrondissement, count(*) AS total_trees,
       count(*) FILTER (WHERE remarquable = 'OUI') AS remarkable_trees
FROM landed_trees GROUP BY arrondissement
"""
