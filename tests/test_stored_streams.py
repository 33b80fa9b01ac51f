"""Stored tables are read as streams in full, also when a table is a folder of several files."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from canopy import runners
from canopy.schemas import MESSAGE_SCHEMA

# Made-up messages of two hours: one sent twice, one for a tree that has a newer one, one unreadable.
_OAK = {"idbase": "1", "arrondissement": "NORD", "espece": "robur", "remarquable": "NON"}
_ASH = {"idbase": "2", "arrondissement": "SUD", "espece": "excelsior", "remarquable": "OUI"}
_VALUES = [json.dumps(_OAK), json.dumps(_ASH), json.dumps(_OAK), json.dumps(_OAK | {"arrondissement": "SUD"}), "no json"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder whose tables are folders of two files each."""
    at = str(tmp_path_factory.mktemp("stored"))
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    fields = {"partition": 0, "topic": "trees", "timestampType": 0}
    rows = [fields | {"offset": i, "value": v.encode(), "timestamp": start + dt.timedelta(minutes=20 * i)}
            for i, v in enumerate(_VALUES)]
    for half in (rows[:2], rows[2:]):
        messages = [tuple(r.get(f.name) for f in MESSAGE_SCHEMA) for r in half]
        spark.createDataFrame(messages, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{at}/tree_messages.parquet")
    for k in range(2):
        page = (k, 2 * k, 2, start + dt.timedelta(hours=k), 200, json.dumps({"results": [_OAK, _ASH]}))
        spark.createDataFrame([page], "page_id long, page_offset long, page_limit int, fetched_at timestamp, "
                              "http_status int, body string").coalesce(1).write.mode("append").parquet(f"{at}/tree_pages.parquet")
    return at


@pytest.mark.parametrize("name, columns, want", [
    ("incremental_landing", ["offset", "idbase"], [(0, "1"), (1, "2"), (2, "1"), (3, "1"), (4, None)]),
    ("incremental_page_ingest", ["source_offset"], [(0,), (1,), (2,), (3,)]),
    ("streaming_arrivals_hourly", ["messages", "bad_messages"], [(3, 0), (2, 1)]),
    ("streaming_dedup_messages", ["first_offset", "copies"], [(0, 2), (1, 1), (3, 1), (4, 1)]),
    ("streaming_inventory_upsert", ["idbase", "arrondissement"], [("1", "SUD"), ("2", "SUD")]),
    ("streaming_district_counts", ["arrondissement", "total_trees"], [("NORD", 2), ("SUD", 2), (None, 1)]),
    ("streaming_quarantine", ["partition", "offset"], [(0, 4)]),
    ("streaming_top_species", ["espece", "count"], [("robur", 3), ("excelsior", 1), (None, 1)]),
])
def test_a_table_of_several_files(spark, folder, name, columns, want):
    got = getattr(runners, name)(spark, folder).select(*columns).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
