"""One clean record per tree, gathered from everything ever landed about it.

The newest landed row of a tree is often not its best: it may lack a height that
an older row has, or hold swapped coordinates.  Each field is therefore chosen on
its own, as the newest usable value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.names import canonical_district, canonical_species, yes_or_no
from canopy.plans.landed import CITY_BOX, MEASURE_CAPS, coordinate_status, measure_flag


def _newest(at: str, usable: Column, *values: Column) -> Column:
    """The values that landed last, the greatest of several at that time, among usable ones."""
    return F.max(F.when(usable, F.struct(F.col(at).alias("at"), *values)))


def tree_master(landed: DataFrame, caps: dict[str, float] | None = None,
                box: dict[str, float] | None = None) -> DataFrame:
    """Per non-NULL idbase, the newest usable value of each field.

    Names are folded and unusable when blank; measures count from above 0 to their
    cap; the flag is oui or non in any case; a point counts inside the box, and
    with its coordinates swapped it is put right.  A field without a usable value
    is NULL.  A row without a landing time is older than all others.

    Landed copies and versions that spell species and district alike are merged
    first, so names are folded once for each tree and spelling, not for each row.
    """
    caps, box = {**MEASURE_CAPS, **(caps or {})}, {**CITY_BOX, **(box or {})}
    status = coordinate_status(**box)
    swapped = status == "swapped"
    flag = yes_or_no(F.col("remarquable"))
    measures = {"circumference_cm": "circonferenceencm", "height_m": "hauteurenm"}
    spelled = landed.where(F.col("idbase").isNotNull()).groupBy("idbase", "espece", "arrondissement").agg(
        F.max("landed_at").alias("landed_at"),
        *[_newest("landed_at", measure_flag(c, caps[c]) == "ok", F.col(c).alias("value")).alias(name)
          for name, c in measures.items()],
        _newest("landed_at", flag.isNotNull(), flag.alias("value")).alias("remarkable"),
        _newest("landed_at", status.isin("ok", "swapped"),
                F.when(swapped, F.col("lat")).otherwise(F.col("lon")).alias("lon"),
                F.when(swapped, F.col("lon")).otherwise(F.col("lat")).alias("lat")).alias("point"))
    named = (spelled.withColumn("species", canonical_species(F.col("espece")))
             .withColumn("district", canonical_district(F.col("arrondissement"))))
    best = named.groupBy("idbase").agg(
        *[_newest("landed_at", F.col(c).isNotNull(), F.col(c).alias("value")).alias(c)
          for c in ("species", "district")],
        *[F.max(c).alias(c) for c in (*measures, "remarkable", "point")],
        F.max("landed_at").alias("last_landed_at"))
    return best.select("idbase", *[F.col(c).getField("value").alias(c) for c in
                                   ("species", "district", *measures, "remarkable")],
                       "point.lon", "point.lat", "last_landed_at")


# Answer SQL (DuckDB) -----------------------------------------------------

_FOLDED = r"NULLIF(trim(regexp_replace({}(replace(nfc_normalize({}), '×', 'x')), '\s+', ' ', 'g')), '')"
_NEWEST = "first({0} ORDER BY landed_at DESC NULLS LAST, {0} DESC) FILTER ({0} IS NOT NULL) AS {0}"

TREE_MASTER_SQL = rf"""
WITH flags AS (
  SELECT *, lower(regexp_replace(remarquable, '^\s+|\s+$', '', 'g')) AS flag,
         lon BETWEEN 3.0 AND 3.25 AND lat BETWEEN 47.2 AND 47.4 AS inside,
         lat BETWEEN 3.0 AND 3.25 AND lon BETWEEN 47.2 AND 47.4 AS swapped
  FROM landed_trees WHERE idbase IS NOT NULL),
usable AS (
  SELECT idbase, landed_at,
         {_FOLDED.format("lower", "espece")} AS species,
         {_FOLDED.format("upper", "arrondissement")} AS district,
         CASE WHEN circonferenceencm > 0 AND circonferenceencm <= 2000 THEN circonferenceencm END AS circumference_cm,
         CASE WHEN hauteurenm > 0 AND hauteurenm <= 60 THEN hauteurenm END AS height_m,
         CASE flag WHEN 'oui' THEN true WHEN 'non' THEN false END AS remarkable,
         CASE WHEN inside THEN {{'lon': lon, 'lat': lat}}
              WHEN swapped THEN {{'lon': lat, 'lat': lon}} END AS point
  FROM flags),
best AS (
  SELECT idbase, {", ".join(_NEWEST.format(c) for c in
                            ("species", "district", "circumference_cm", "height_m", "remarkable", "point"))},
         max(landed_at) AS last_landed_at
  FROM usable GROUP BY idbase)
SELECT idbase, species, district, circumference_cm, height_m, remarkable,
       point.lon AS lon, point.lat AS lat, last_landed_at FROM best
"""
