"""Schemas of the record in its successive forms, and the history tables.

The wire record is what the API returns and the topic carries; the landing
table flattens its point into lon and lat; the history tables are the
declared SQL tables the reports are appended to.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 fields of a wire record, in wire order.
WIRE_FIELDS = [
    "idbase", "typeemplacement", "domanialite", "arrondissement",
    "complementadresse", "adresse", "idemplacement", "libellefrancais",
    "genre", "espece", "varieteoucultivar", "circonferenceencm",
    "hauteurenm", "stadedeveloppement", "remarquable", "geo_point_2d",
]

MEASURE_FIELDS = ("circonferenceencm", "hauteurenm")

POINT_SCHEMA = T.StructType([
    T.StructField("lon", T.DoubleType(), True),
    T.StructField("lat", T.DoubleType(), True),
])

WIRE_SCHEMA = T.StructType(
    [T.StructField(name, T.DoubleType() if name in MEASURE_FIELDS else T.StringType(), True)
     for name in WIRE_FIELDS[:-1]]
    + [T.StructField("geo_point_2d", POINT_SCHEMA, True)]
)

SCALAR_FIELDS = WIRE_FIELDS[:-1]

# Landing order: the 15 scalar wire fields, then the point as lon, lat.
LANDING_COLUMNS = SCALAR_FIELDS + ["lon", "lat"]

LANDING_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType, True) for f in WIRE_SCHEMA.fields[:-1]]
    + [T.StructField("lon", T.DoubleType(), True), T.StructField("lat", T.DoubleType(), True)]
)

# The landing table as stored, with the time of the run that appended each row.
LANDED_COLUMNS = LANDING_COLUMNS + ["landed_at"]
LANDED_SCHEMA = T.StructType(
    LANDING_SCHEMA.fields + [T.StructField("landed_at", T.TimestampType(), True)])

# Analytic names a position-bound reader gives the 17 landing columns.  Note
# positions 12 and 13: read this way, circumference lands in "hauteur".
POSITIONAL_NAMES = [
    "idbase", "type", "domanialite", "arrondissement", "complement_adresse",
    "adresse", "id_location", "nom", "genre", "espece", "variete",
    "hauteur", "circonference", "stade_developpement", "remarquable", "lon", "lat",
]

# Analytic names bound by the landing column's meaning.
NAMED_BINDING = {
    "idbase": "idbase", "typeemplacement": "type", "domanialite": "domanialite",
    "arrondissement": "arrondissement", "complementadresse": "complement_adresse",
    "adresse": "adresse", "idemplacement": "id_location", "libellefrancais": "nom",
    "genre": "genre", "espece": "espece", "varieteoucultivar": "variete",
    "circonferenceencm": "circonference", "hauteurenm": "hauteur",
    "stadedeveloppement": "stade_developpement", "remarquable": "remarquable",
    "lon": "lon", "lat": "lat",
}

# Declared history tables: (column, SQL type, width for VARCHAR or None).
HISTORY_TABLES = {
    "trees_by_arrondissement": [
        ("arrondissement", "VARCHAR", 50), ("total_trees", "INT", None),
        ("timestamp", "TIMESTAMP", None)],
    "trees_by_species": [
        ("espece", "VARCHAR", 100), ("count", "INT", None), ("timestamp", "TIMESTAMP", None)],
    "trees_height_stats": [
        ("espece", "VARCHAR", 100), ("avg_height", "DOUBLE", None),
        ("max_height", "DOUBLE", None), ("min_height", "DOUBLE", None),
        ("count", "INT", None), ("timestamp", "TIMESTAMP", None)],
    "trees_remarkable_stats": [
        ("arrondissement", "VARCHAR", 50), ("total_trees", "INT", None),
        ("remarkable_trees", "INT", None), ("timestamp", "TIMESTAMP", None)],
    "trees_geo_data": [
        ("lat", "DOUBLE", None), ("lon", "DOUBLE", None), ("arrondissement", "VARCHAR", 50),
        ("espece", "VARCHAR", 100), ("hauteur", "DOUBLE", None),
        ("remarquable", "VARCHAR", 10), ("timestamp", "TIMESTAMP", None)],
}

SPARK_TYPE_OF_SQL = {"VARCHAR": "string", "INT": "int", "DOUBLE": "double",
                     "TIMESTAMP": "timestamp"}

# The stored history tables under the names they are kept as.
HISTORY_STORE = {
    "trees_by_arrondissement": "district_count_history",
    "trees_by_species": "species_count_history",
    "trees_height_stats": "height_stats_history",
    "trees_remarkable_stats": "remarkable_history",
    "trees_geo_data": "location_history",
}

# Kafka's frame as the topic reader returns it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])
