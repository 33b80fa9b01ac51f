"""The five reports on a small golden case, and their laws on real tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F
from canopy.schemas import LANDED_SCHEMA

RUN = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Made-up golden rows: (copies, district, species, circumference, height, flag, lon, lat)
GOLDEN = [
    (1, "A", "alba", 100, 10, "OUI", 2.25, 48.75), (1, "A", "alba", 110, 12, "NON", 2.25, 48.75),
    (1, "A", "alba", 120, 14, "oui", 2.5, None), (1, "B", "alba", 130, 16, None, None, None),
    (1, "B", "alba", 140, 20, "OUI", 2.5, 48.5), (1, "B", "alba", 150, 0, "NON", 2.5, 48.5),
    (1, "B", "alba", 160, None, "NON", 2.5, 48.5), (5, "A", "nigra", 50, 5, "NON", 2.0, 48.0),
    (1, None, "rubra", 60, 6, "OUI", 2.0, 48.0), (1, None, None, None, None, None, None, None),
]


def golden(spark):
    rows = []
    for n, d, e, c, h, r, lon, lat in GOLDEN:
        for _ in range(n):
            rec = {k: None for k in LANDED_SCHEMA.names}
            rec.update(arrondissement=d, espece=e, remarquable=r, lon=lon, lat=lat,
                       circonferenceencm=None if c is None else float(c),
                       hauteurenm=None if h is None else float(h))
            rows.append(tuple(rec[k] for k in LANDED_SCHEMA.names))
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def test_position_binding_reads_circumference_as_height(spark):
    from canopy.operators.basic import rename_landed
    g = golden(spark)
    by_name = rename_landed(g, "name")
    by_pos = rename_landed(g, "position")
    assert by_name.select("hauteur").where("hauteur = 20").count() == 1
    assert by_pos.agg(F.max("hauteur")).first()[0] == 160.0
    assert by_pos.agg(F.max("circonference")).first()[0] == 20.0
    assert set(by_pos.columns) == set(by_name.columns)
