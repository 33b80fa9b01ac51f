"""Analyses of the landing table: profiles, quality checks and summaries.

The landing table is a bag: replayed landings repeat rows, retried runs
append rows twice and later versions of a tree sit beside earlier ones.
Unless a function says otherwise it counts every row as landed.  Every
grouping here is a hash aggregate with a partial step before the shuffle;
name folding runs on distinct spellings after a first aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.geo import EARTH_RADIUS_KM, haversine, is_number, located
from canopy.functions.flags import utc_date
from canopy.functions.names import (canonical_district, canonical_genus, canonical_species,
                                    is_yes_loose, street_of)
from canopy.operators.sequence import with_session_start
from canopy.operators.stats import exact_median
from canopy.schemas import LANDED_COLUMNS

# Default bounding box of the city, in degrees (edges inside).
CITY_BOX = {"lon_min": 3.0, "lon_max": 3.25, "lat_min": 47.2, "lat_max": 47.4}

# Default caps above which a measure is implausible: cm and m.
MEASURE_CAPS = {"circonferenceencm": 2000.0, "hauteurenm": 60.0}


def landing_profile(landed: DataFrame) -> DataFrame:
    """Per column: all rows, NULLs, and distinct non-NULL values.

    Values are compared as text, which keeps them exact (all NaN are one
    value) and lets one aggregate serve columns of every type.  An empty table
    has a row per column too, all 0.
    """
    cols = [c for c in landed.columns]
    as_text = landed.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = as_text.unpivot([], cols, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    every = landed.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"),
        F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    return per_value.unionByName(every).groupBy("column_name").agg(
        F.sum("n").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long")
        .alias("null_count"),
        F.count("value").alias("distinct_values"))


def measure_flag(col: str, cap: float):
    c = F.col(col)
    return (F.when(c.isNull(), "missing").when(F.isnan(c), "nan").when(c == 0, "zero")
            .when(c < 0, "negative").when(c > cap, "too_large").otherwise("ok"))


def measure_anomalies(landed: DataFrame, caps: dict[str, float] | None = None) -> DataFrame:
    """Per measure, rows by first applicable flag: missing, nan, zero,
    negative, too_large, ok."""
    caps = {**MEASURE_CAPS, **(caps or {})}
    flags = landed.select(*[measure_flag(m, caps[m]).alias(m) for m in MEASURE_CAPS])
    long = flags.unpivot([], list(MEASURE_CAPS), "measure", "flag")
    return long.groupBy("measure", "flag").agg(F.count(F.lit(1)).alias("rows"))


def coordinate_status(lon_min: float, lon_max: float, lat_min: float, lat_max: float):
    lon, lat = F.col("lon"), F.col("lat")
    inside = lon.between(lon_min, lon_max) & lat.between(lat_min, lat_max)
    swapped = lat.between(lon_min, lon_max) & lon.between(lat_min, lat_max)
    return (F.when(~located(lon, lat), "missing").when((lon == 0) & (lat == 0), "zero")
            .when(~inside & swapped, "swapped").when(~inside, "outside").otherwise("ok"))


def coordinate_validation(landed: DataFrame, box: dict[str, float] | None = None) -> DataFrame:
    """Rows per point status: missing, zero, swapped, outside, ok."""
    b = {**CITY_BOX, **(box or {})}
    status = coordinate_status(b["lon_min"], b["lon_max"], b["lat_min"], b["lat_max"])
    return landed.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))


def district_measure_stats(landed: DataFrame) -> DataFrame:
    """Per district: rows, and summaries of usable (finite, positive) measures."""
    h, c = F.col("hauteurenm"), F.col("circonferenceencm")
    uh = F.when(is_number(h) & (h > 0), h)
    uc = F.when(is_number(c) & (c > 0), c)
    return landed.groupBy("arrondissement").agg(
        F.count(F.lit(1)).alias("rows"), F.count(uh).alias("measured_heights"),
        F.avg(uh).alias("avg_height"), F.min(uh).alias("min_height"),
        F.max(uh).alias("max_height"), F.count(uc).alias("measured_circumferences"),
        F.avg(uc).alias("avg_circumference"))


def size_class_histogram(landed: DataFrame, width: int = 50) -> DataFrame:
    """Rows per district and circumference class of ``width`` cm."""
    c = F.col("circonferenceencm")
    cls = F.when(is_number(c) & (c >= 0), (F.floor(c / width) * width).cast("long"))
    return landed.groupBy("arrondissement", cls.alias("size_class")).agg(
        F.count(F.lit(1)).alias("rows"))


def stage_by_species_rollup(landed: DataFrame) -> DataFrame:
    """Rows per (species, stage), per species and in total; ``level`` marks
    subtotals (1) and the grand total (2) apart from NULL values."""
    out = landed.rollup("espece", "stadedeveloppement").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.grouping("espece") + F.grouping("stadedeveloppement")).alias("level"))
    return out.select("espece", "stadedeveloppement", F.col("level").cast("int"), "rows")


def district_bounding_boxes(landed: DataFrame) -> DataFrame:
    """Extent and mean point of each district's located rows."""
    pts = landed.where(located(F.col("lon"), F.col("lat")))
    return pts.groupBy("arrondissement").agg(
        F.count(F.lit(1)).alias("located"), F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"), F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"), F.avg("lon").alias("avg_lon"), F.avg("lat").alias("avg_lat"))


def _pair_counts(landed: DataFrame) -> DataFrame:
    return landed.groupBy("arrondissement", "espece").agg(F.count(F.lit(1)).alias("rows"))


def species_share_by_district(landed: DataFrame) -> DataFrame:
    """Each (district, species) pair's rows and share of its district."""
    pairs = _pair_counts(landed)
    total = F.sum("rows").over(Window.partitionBy("arrondissement"))
    return pairs.withColumn("share", F.col("rows") / total)


def district_species_top5(landed: DataFrame, k: int = 5) -> DataFrame:
    """The k most common species per district, ties by name."""
    pairs = _pair_counts(landed.where(F.col("espece").isNotNull()))
    w = Window.partitionBy("arrondissement").orderBy(F.col("rows").desc(), F.col("espece").asc())
    return (pairs.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("arrondissement", "rank", "espece", "rows"))


def species_diversity_by_district(landed: DataFrame) -> DataFrame:
    """Rows with a species, distinct species and Shannon index per district.

    H = ln N - sum(c ln c) / N over species counts c, so one aggregate over
    the (district, species) counts gives it without a window.
    """
    pairs = _pair_counts(landed.where(F.col("espece").isNotNull()))
    agg = pairs.groupBy("arrondissement").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("species"),
        F.sum(F.col("rows") * F.log(F.col("rows"))).alias("_s"))
    return agg.select("arrondissement", "rows", "species",
                      (F.log(F.col("rows")) - F.col("_s") / F.col("rows")).alias("shannon"))


def grid_density(landed: DataFrame, cell_degrees: float = 0.001) -> DataFrame:
    """Rows and distinct trees per grid cell of ``cell_degrees``."""
    scale = 1.0 / cell_degrees
    pts = landed.where(located(F.col("lon"), F.col("lat")))
    return pts.groupBy(F.floor(F.col("lon") * scale).cast("long").alias("cell_x"),
                       F.floor(F.col("lat") * scale).cast("long").alias("cell_y")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("idbase").alias("trees"))


def duplicate_locations(landed: DataFrame) -> DataFrame:
    """Exact points carried by more than one distinct tree."""
    pts = landed.where(F.col("idbase").isNotNull() & located(F.col("lon"), F.col("lat")))
    per = pts.groupBy("lon", "lat").agg(F.countDistinct("idbase").alias("trees"))
    return per.where(F.col("trees") > 1)


def site_reuse(landed: DataFrame) -> DataFrame:
    """Planting sites that carried more than one distinct tree."""
    sites = landed.where(F.col("idemplacement").isNotNull())
    per = sites.groupBy("idemplacement").agg(F.countDistinct("idbase").alias("trees"),
                                             F.count(F.lit(1)).alias("rows"))
    return per.where(F.col("trees") > 1)


def street_counts(landed: DataFrame) -> DataFrame:
    """Rows and distinct trees per street name."""
    return landed.groupBy(street_of(F.col("adresse")).alias("street")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("idbase").alias("trees"))


def species_name_canonical(landed: DataFrame) -> DataFrame:
    """Rows and raw spellings per folded species name."""
    raw = landed.groupBy("espece").agg(F.count(F.lit(1)).alias("n"))
    raw = raw.withColumn("canonical_espece", canonical_species(F.col("espece")))
    return raw.groupBy("canonical_espece").agg(F.sum("n").alias("rows"),
                                               F.count("espece").alias("spellings"))


def district_name_canonical(landed: DataFrame) -> DataFrame:
    """Rows and raw spellings per folded district name."""
    raw = landed.groupBy("arrondissement").agg(F.count(F.lit(1)).alias("n"))
    raw = raw.withColumn("canonical_arrondissement", canonical_district(F.col("arrondissement")))
    return raw.groupBy("canonical_arrondissement").agg(F.sum("n").alias("rows"),
                                                       F.count("arrondissement").alias("spellings"))


def genus_species_conflicts(landed: DataFrame) -> DataFrame:
    """Folded species names recorded under more than one folded genus."""
    raw = landed.groupBy("espece", "genre").agg(F.count(F.lit(1)).alias("n"))
    raw = raw.select(canonical_species(F.col("espece")).alias("canonical_espece"),
                     canonical_genus(F.col("genre")).alias("canonical_genre"), "n")
    out = raw.where(F.col("canonical_espece").isNotNull()).groupBy("canonical_espece").agg(
        F.countDistinct("canonical_genre").alias("genera"), F.sum("n").alias("rows"))
    return out.where(F.col("genera") > 1)


def remarkable_stats_normalized(landed: DataFrame) -> DataFrame:
    """Total and remarkable rows per folded district; the flag folded too."""
    raw = landed.groupBy("arrondissement").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(is_yes_loose(F.col("remarquable")), F.lit(1))).alias("r"))
    raw = raw.withColumn("canonical_arrondissement", canonical_district(F.col("arrondissement")))
    return raw.groupBy("canonical_arrondissement").agg(
        F.sum("n").alias("total_trees"), F.sum("r").alias("remarkable_trees"))


def approx_height_quantiles(landed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and median of measured height per species, from a sketch.

    ``percentile_approx`` keeps a mergeable summary per group, so partial
    aggregation applies; with accuracy a, each value's rank is within n/a.
    """
    h = F.col("hauteurenm")
    rows = landed.where(is_number(h))
    q = F.percentile_approx(h, [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("espece").agg(F.count(F.lit(1)).alias("measured"), q.alias("q"))
    return out.select("espece", "measured", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def approx_distinct_trees(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog estimate of distinct trees per district."""
    return landed.groupBy("arrondissement").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("idbase", rsd).alias("trees_estimate"))


def approx_heavy_species(landed: DataFrame, share: float = 0.01) -> DataFrame:
    """Species holding at least ``share`` of all landed rows, with their rows.

    Species are few, so the grouped counts after partial aggregation are
    exact and cheap; the table's total is a count that reads no column.
    """
    per = landed.groupBy("espece").agg(F.count(F.lit(1)).alias("est_rows"))
    total = landed.agg(F.count(F.lit(1))).scalar()
    return (per.where(F.col("espece").isNotNull() & (F.col("est_rows") >= total * share))
            .select("espece", "est_rows"))


def replay_overcount(landed: DataFrame) -> DataFrame:
    """Per landing day: rows, distinct trees, trees first seen, and running totals."""
    day = utc_date("landed_at")
    per_tree_day = landed.groupBy(day.alias("day"), "idbase").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_tree_day.groupBy("day").agg(F.sum("n").alias("rows"),
                                              F.count("idbase").alias("trees"))
    first = (per_tree_day.where(F.col("idbase").isNotNull()).groupBy("idbase")
             .agg(F.min("day").alias("day")).groupBy("day")
             .agg(F.count(F.lit(1)).alias("new_trees")))
    out = per_day.join(first, "day", "left").fillna(0, ["new_trees"])
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return out.select("day", "rows", "trees", "new_trees",
                      F.sum("rows").over(w).alias("cumulative_rows"),
                      F.sum("new_trees").over(w).alias("cumulative_trees"))


def landing_run_sessions(landed: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Landing runs rebuilt from landing times: a gap over ``gap_minutes``
    between consecutive distinct times starts a new run.

    A run may stamp all its rows with one time, so copies are counted per time
    and tree before the rows meet their run."""
    copies = (landed.where(F.col("landed_at").isNotNull()).groupBy("landed_at", "idbase")
              .agg(F.count(F.lit(1)).alias("copies")))
    return with_session_start(copies, "landed_at", gap_minutes * 60.0).groupBy("session_start").agg(
        F.min("landed_at").alias("run_start"), F.max("landed_at").alias("run_end"),
        F.sum("copies").alias("rows"), F.countDistinct("idbase").alias("trees")
    ).select("run_start", "run_end", "rows", "trees")


def height_circumference_fit(landed: DataFrame, min_rows: int = 10) -> DataFrame:
    """Least-squares line height = intercept + slope * circumference per species."""
    h, c = F.col("hauteurenm"), F.col("circonferenceencm")
    rows = landed.where(F.col("espece").isNotNull() & is_number(h) & (h > 0)
                        & is_number(c) & (c > 0))
    fit = rows.groupBy("espece").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(h, c).alias("slope"),
        F.regr_intercept(h, c).alias("intercept"), F.regr_r2(h, c).alias("r2"),
        F.min(c).alias("_cmin"), F.max(c).alias("_cmax"))
    return (fit.where((F.col("n") >= min_rows) & (F.col("_cmin") < F.col("_cmax")))
            .select("espece", "n", "slope", "intercept", "r2"))


def height_imputation(landed: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    """Heights filled from circumference for rows with a missing or zero height."""
    fit = fit if fit is not None else height_circumference_fit(landed)
    h, c = F.col("hauteurenm"), F.col("circonferenceencm")
    need = landed.where((h.isNull() | F.isnan(h) | (h == 0)) & is_number(c) & (c > 0))
    out = need.join(fit.select("espece", "slope", "intercept"), "espece")
    return out.select("idbase", "landed_at", "espece", "circonferenceencm",
                      (F.col("intercept") + F.col("slope") * c).alias("imputed_height"))


def misplaced_trees(landed: DataFrame, max_km: float = 5.0) -> DataFrame:
    """Located rows farther than ``max_km`` from their district's median point."""
    pts = landed.where(F.col("arrondissement").isNotNull() & located(F.col("lon"), F.col("lat")))
    axes = pts.select("arrondissement", F.inline(F.array(
        *[F.struct(F.lit(a).alias("axis"), F.col(a).alias("degrees")) for a in ("lon", "lat")])))
    medians = exact_median(axes, ["arrondissement", "axis"], "degrees", "middle")
    centre = medians.groupBy("arrondissement").agg(
        *[F.max(F.when(F.col("axis") == a, F.col("middle"))).alias(f"c_{a}") for a in ("lon", "lat")])
    out = pts.join(centre, "arrondissement")
    dist = haversine(F.col("lon"), F.col("lat"), F.col("c_lon"), F.col("c_lat"), EARTH_RADIUS_KM)
    return (out.withColumn("distance_km", dist).where(F.col("distance_km") > max_km)
            .select("idbase", "landed_at", "arrondissement", "lon", "lat", "distance_km"))


def daily_cumulative(landed: DataFrame, key: str, measures: dict) -> DataFrame:
    """Per landing day D and key value present by D: each measure summed over
    all rows landed up to the end of D (UTC).

    ``measures`` maps output names to per-row 0/1 columns.  Keys are carried
    from their first landing day to the last one over an exploded date range
    joined to the landing days, so the output has one row per (day, key
    present) and no row pairs are enumerated.
    """
    day = utc_date("landed_at")
    daily = landed.groupBy(day.alias("day"), key).agg(
        *[F.sum(c).alias(n) for n, c in measures.items()])
    days = daily.select("day").distinct()
    # daily has one row per (day, key): as small as the output itself.
    spans = daily.groupBy(key).agg(F.min("day").alias("first_day")).withColumn(
        "last_day", landed.agg(F.max(day)).scalar())
    grid = spans.select(key, F.explode(
        F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("day"))
    grid = grid.join(days, "day", "left_semi")
    g, d = grid.alias("g"), daily.alias("d")
    full = g.join(d, (F.col("g.day") == F.col("d.day")) & F.col(f"g.{key}").eqNullSafe(
        F.col(f"d.{key}")), "left")
    full = full.select(F.col("g.day").alias("snapshot_day"), F.col(f"g.{key}").alias(key),
                       *[F.coalesce(f"d.{n}", F.lit(0)).alias(n) for n in measures])
    w = Window.partitionBy(key).orderBy("snapshot_day").rowsBetween(Window.unboundedPreceding, 0)
    return full.select("snapshot_day", key,
                       *[F.sum(n).over(w).cast("long").alias(n) for n in measures])


def history_backfill_rows(landed: DataFrame) -> DataFrame:
    """Daily cumulative district totals, as if the report ran after each day."""
    return daily_cumulative(landed, "arrondissement", {
        "total_trees": F.lit(1),
        "remarkable_trees": F.when(F.col("remarquable") == "OUI", 1).otherwise(0)})


def species_history_rows(landed: DataFrame, k: int = 50) -> DataFrame:
    """Daily top-k species over all rows landed by each day, ranked as the
    species report ranks them: count descending, then name, NULL last."""
    counts = daily_cumulative(landed, "espece", {"count": F.lit(1)})
    w = Window.partitionBy("snapshot_day").orderBy(F.col("count").desc(),
                                                    F.col("espece").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("snapshot_day", "rank", "espece", "count"))


# Answer SQL (DuckDB, over the stored tables registered as views) ----------

LANDING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT CAST({c} AS VARCHAR)) AS distinct_values FROM landed_trees"
    for c in LANDED_COLUMNS)

MEASURE_ANOMALIES_SQL = """
WITH f AS (
  SELECT CASE WHEN circonferenceencm IS NULL THEN 'missing' WHEN isnan(circonferenceencm) THEN 'nan'
              WHEN circonferenceencm = 0 THEN 'zero' WHEN circonferenceencm < 0 THEN 'negative'
              WHEN circonferenceencm > 2000 THEN 'too_large' ELSE 'ok' END AS c,
         CASE WHEN hauteurenm IS NULL THEN 'missing' WHEN isnan(hauteurenm) THEN 'nan'
              WHEN hauteurenm = 0 THEN 'zero' WHEN hauteurenm < 0 THEN 'negative'
              WHEN hauteurenm > 60 THEN 'too_large' ELSE 'ok' END AS h
  FROM landed_trees)
SELECT 'circonferenceencm' AS measure, c AS flag, count(*) AS rows FROM f GROUP BY c
UNION ALL SELECT 'hauteurenm', h, count(*) FROM f GROUP BY h
"""

COORDINATE_VALIDATION_SQL = """
SELECT CASE
  WHEN lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat) THEN 'missing'
  WHEN lon = 0 AND lat = 0 THEN 'zero'
  WHEN NOT (lon BETWEEN 3.0 AND 3.25 AND lat BETWEEN 47.2 AND 47.4)
       AND lat BETWEEN 3.0 AND 3.25 AND lon BETWEEN 47.2 AND 47.4 THEN 'swapped'
  WHEN NOT (lon BETWEEN 3.0 AND 3.25 AND lat BETWEEN 47.2 AND 47.4) THEN 'outside'
  ELSE 'ok' END AS status, count(*) AS rows
FROM landed_trees GROUP BY status
"""

DISTRICT_MEASURE_STATS_SQL = """
WITH u AS (
  SELECT arrondissement,
         CASE WHEN NOT isnan(hauteurenm) AND hauteurenm > 0 THEN hauteurenm END AS h,
         CASE WHEN NOT isnan(circonferenceencm) AND circonferenceencm > 0 THEN circonferenceencm END AS c
  FROM landed_trees)
SELECT arrondissement, count(*) AS rows, count(h) AS measured_heights, avg(h) AS avg_height,
       min(h) AS min_height, max(h) AS max_height, count(c) AS measured_circumferences,
       avg(c) AS avg_circumference
FROM u GROUP BY arrondissement
"""

SIZE_CLASS_HISTOGRAM_SQL = """
SELECT arrondissement,
       CASE WHEN NOT isnan(circonferenceencm) AND circonferenceencm >= 0
            THEN CAST(floor(circonferenceencm / 50) * 50 AS BIGINT) END AS size_class,
       count(*) AS rows
FROM landed_trees GROUP BY ALL
"""

STAGE_BY_SPECIES_ROLLUP_SQL = """
SELECT espece, stadedeveloppement,
       CAST(grouping(espece) + grouping(stadedeveloppement) AS INTEGER) AS level, count(*) AS rows
FROM landed_trees GROUP BY ROLLUP (espece, stadedeveloppement)
"""

DISTRICT_BOUNDING_BOXES_SQL = """
SELECT arrondissement, count(*) AS located, min(lon) AS min_lon, max(lon) AS max_lon,
       min(lat) AS min_lat, max(lat) AS max_lat, avg(lon) AS avg_lon, avg(lat) AS avg_lat
FROM landed_trees WHERE NOT isnan(lon) AND NOT isnan(lat) GROUP BY arrondissement
"""

SPECIES_SHARE_BY_DISTRICT_SQL = """
WITH p AS (SELECT arrondissement, espece, count(*) AS rows FROM landed_trees GROUP BY ALL)
SELECT arrondissement, espece, rows,
       rows / sum(rows) OVER (PARTITION BY arrondissement) AS share
FROM p
"""

DISTRICT_SPECIES_TOP5_SQL = """
WITH p AS (SELECT arrondissement, espece, count(*) AS rows FROM landed_trees
           WHERE espece IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY arrondissement
                                         ORDER BY rows DESC, espece ASC) AS INTEGER) AS rank FROM p)
SELECT arrondissement, rank, espece, rows FROM r WHERE rank <= 5
"""

SPECIES_DIVERSITY_BY_DISTRICT_SQL = """
WITH p AS (SELECT arrondissement, espece, count(*) AS c FROM landed_trees
           WHERE espece IS NOT NULL GROUP BY ALL)
SELECT arrondissement, sum(c) AS rows, count(*) AS species,
       ln(sum(c)) - sum(c * ln(c)) / sum(c) AS shannon
FROM p GROUP BY arrondissement
"""

GRID_DENSITY_SQL = """
SELECT CAST(floor(lon * 1000.0) AS BIGINT) AS cell_x, CAST(floor(lat * 1000.0) AS BIGINT) AS cell_y,
       count(*) AS rows, count(DISTINCT idbase) AS trees
FROM landed_trees WHERE NOT isnan(lon) AND NOT isnan(lat) GROUP BY ALL
"""

DUPLICATE_LOCATIONS_SQL = """
SELECT lon, lat, count(DISTINCT idbase) AS trees FROM landed_trees
WHERE idbase IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
GROUP BY lon, lat HAVING count(DISTINCT idbase) > 1
"""

SITE_REUSE_SQL = """
SELECT idemplacement, count(DISTINCT idbase) AS trees, count(*) AS rows FROM landed_trees
WHERE idemplacement IS NOT NULL GROUP BY idemplacement HAVING count(DISTINCT idbase) > 1
"""

STREET_COUNTS_SQL = r"""
WITH s AS (
  SELECT idbase, upper(regexp_replace(regexp_replace(regexp_extract(adresse, '^[^,\r\n]*'),
                 '^[0-9]+\s+', ''), '^\s+|\s+$', '', 'g')) AS street
  FROM landed_trees)
SELECT NULLIF(street, '') AS street, count(*) AS rows, count(DISTINCT idbase) AS trees
FROM s GROUP BY 1
"""

SPECIES_NAME_CANONICAL_SQL = r"""
WITH c AS (SELECT espece, NULLIF(trim(regexp_replace(lower(replace(nfc_normalize(espece), '×', 'x')),
                                                     '\s+', ' ', 'g')), '') AS canonical_espece
           FROM landed_trees)
SELECT canonical_espece, count(*) AS rows, count(DISTINCT espece) AS spellings
FROM c GROUP BY canonical_espece
"""

DISTRICT_NAME_CANONICAL_SQL = r"""
WITH c AS (SELECT arrondissement,
                  NULLIF(trim(regexp_replace(upper(replace(nfc_normalize(arrondissement), '×', 'x')),
                                             '\s+', ' ', 'g')), '') AS canonical_arrondissement
           FROM landed_trees)
SELECT canonical_arrondissement, count(*) AS rows, count(DISTINCT arrondissement) AS spellings
FROM c GROUP BY canonical_arrondissement
"""

GENUS_SPECIES_CONFLICTS_SQL = r"""
WITH c AS (
  SELECT NULLIF(trim(regexp_replace(lower(replace(nfc_normalize(espece), '×', 'x')), '\s+', ' ', 'g')), '')
           AS canonical_espece,
         NULLIF(trim(regexp_replace(lower(nfc_normalize(genre)), '\s+', ' ', 'g')), '') AS canonical_genre
  FROM landed_trees)
SELECT canonical_espece, count(DISTINCT canonical_genre) AS genera, count(*) AS rows
FROM c WHERE canonical_espece IS NOT NULL GROUP BY canonical_espece
HAVING count(DISTINCT canonical_genre) > 1
"""

REMARKABLE_STATS_NORMALIZED_SQL = r"""
WITH c AS (
  SELECT NULLIF(trim(regexp_replace(upper(replace(nfc_normalize(arrondissement), '×', 'x')),
                                    '\s+', ' ', 'g')), '') AS canonical_arrondissement,
         coalesce(lower(regexp_replace(remarquable, '^\s+|\s+$', '', 'g')) = 'oui', false) AS yes
  FROM landed_trees)
SELECT canonical_arrondissement, count(*) AS total_trees, count(*) FILTER (WHERE yes) AS remarkable_trees
FROM c GROUP BY canonical_arrondissement
"""

APPROX_HEAVY_SPECIES_SQL = """
SELECT espece, count(*) AS est_rows FROM landed_trees WHERE espece IS NOT NULL
GROUP BY espece HAVING count(*) >= 0.01 * (SELECT count(*) FROM landed_trees)
"""

REPLAY_OVERCOUNT_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, idbase FROM landed_trees),
per_day AS (SELECT day, count(*) AS rows, count(DISTINCT idbase) AS trees FROM r GROUP BY day),
firsts AS (SELECT day, count(*) AS new_trees FROM
             (SELECT idbase, min(day) AS day FROM r WHERE idbase IS NOT NULL GROUP BY idbase)
           GROUP BY day),
j AS (SELECT p.day, p.rows, p.trees, coalesce(f.new_trees, 0) AS new_trees
      FROM per_day p LEFT JOIN firsts f ON p.day = f.day)
SELECT day, rows, trees, new_trees,
       CAST(sum(rows) OVER (ORDER BY day) AS BIGINT) AS cumulative_rows,
       CAST(sum(new_trees) OVER (ORDER BY day) AS BIGINT) AS cumulative_trees
FROM j
"""

LANDING_RUN_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT landed_at FROM landed_trees WHERE landed_at IS NOT NULL),
s AS (SELECT landed_at, CASE WHEN lag(landed_at) OVER (ORDER BY landed_at) IS NULL
                              OR landed_at - lag(landed_at) OVER (ORDER BY landed_at) > INTERVAL 30 MINUTE
                         THEN 1 ELSE 0 END AS start FROM t),
g AS (SELECT landed_at, sum(start) OVER (ORDER BY landed_at) AS run FROM s)
SELECT min(l.landed_at) AS run_start, max(l.landed_at) AS run_end, count(*) AS rows,
       count(DISTINCT l.idbase) AS trees
FROM landed_trees l JOIN g ON l.landed_at = g.landed_at GROUP BY g.run
"""

HEIGHT_CIRCUMFERENCE_FIT_SQL = """
WITH r AS (SELECT espece, hauteurenm AS h, circonferenceencm AS c FROM landed_trees
           WHERE espece IS NOT NULL AND NOT isnan(hauteurenm) AND hauteurenm > 0
             AND NOT isnan(circonferenceencm) AND circonferenceencm > 0)
SELECT espece, count(*) AS n, regr_slope(h, c) AS slope, regr_intercept(h, c) AS intercept,
       regr_r2(h, c) AS r2
FROM r GROUP BY espece HAVING count(*) >= 10 AND min(c) < max(c)
"""

HEIGHT_IMPUTATION_SQL = f"""
WITH fit AS ({HEIGHT_CIRCUMFERENCE_FIT_SQL})
SELECT l.idbase, l.landed_at, l.espece, l.circonferenceencm,
       f.intercept + f.slope * l.circonferenceencm AS imputed_height
FROM landed_trees l JOIN fit f ON l.espece = f.espece
WHERE (l.hauteurenm IS NULL OR isnan(l.hauteurenm) OR l.hauteurenm = 0)
  AND NOT isnan(l.circonferenceencm) AND l.circonferenceencm > 0
"""

MISPLACED_TREES_SQL = """
WITH p AS (SELECT * FROM landed_trees WHERE arrondissement IS NOT NULL
             AND NOT isnan(lon) AND NOT isnan(lat)),
c AS (SELECT arrondissement, median(lon) AS c_lon, median(lat) AS c_lat FROM p GROUP BY arrondissement),
d AS (SELECT p.idbase, p.landed_at, p.arrondissement, p.lon, p.lat,
             2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin((radians(c.c_lat) - radians(p.lat)) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(c.c_lat))
                 * pow(sin((radians(c.c_lon) - radians(p.lon)) / 2), 2)))) AS distance_km
      FROM p JOIN c ON p.arrondissement = c.arrondissement)
SELECT * FROM d WHERE distance_km > 5.0
"""

HISTORY_BACKFILL_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, arrondissement, remarquable
           FROM landed_trees),
days AS (SELECT DISTINCT day FROM r),
firsts AS (SELECT arrondissement, min(day) AS first_day FROM r GROUP BY arrondissement),
daily AS (SELECT day, arrondissement, count(*) AS n,
                 count(*) FILTER (WHERE remarquable = 'OUI') AS k FROM r GROUP BY ALL),
grid AS (SELECT d.day, f.arrondissement FROM days d JOIN firsts f ON d.day >= f.first_day)
SELECT g.day AS snapshot_day, g.arrondissement,
       CAST(sum(coalesce(x.n, 0)) OVER w AS BIGINT) AS total_trees,
       CAST(sum(coalesce(x.k, 0)) OVER w AS BIGINT) AS remarkable_trees
FROM grid g LEFT JOIN daily x ON g.day = x.day AND g.arrondissement IS NOT DISTINCT FROM x.arrondissement
WINDOW w AS (PARTITION BY g.arrondissement ORDER BY g.day)
"""

SPECIES_HISTORY_BACKFILL_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, espece FROM landed_trees),
days AS (SELECT DISTINCT day FROM r),
firsts AS (SELECT espece, min(day) AS first_day FROM r GROUP BY espece),
daily AS (SELECT day, espece, count(*) AS n FROM r GROUP BY ALL),
grid AS (SELECT d.day, f.espece FROM days d JOIN firsts f ON d.day >= f.first_day),
c AS (SELECT g.day AS snapshot_day, g.espece,
             CAST(sum(coalesce(x.n, 0)) OVER (PARTITION BY g.espece ORDER BY g.day) AS BIGINT) AS "count"
      FROM grid g LEFT JOIN daily x ON g.day = x.day AND g.espece IS NOT DISTINCT FROM x.espece),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_day
                                         ORDER BY "count" DESC, espece ASC NULLS LAST) AS INTEGER) AS rank
      FROM c)
SELECT snapshot_day, rank, espece, "count" FROM k WHERE rank <= 50
"""
