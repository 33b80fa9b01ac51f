"""Repeated readings of a source: every row once per cycle, and the changes between readings."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from canopy import runners as R
from canopy.plans import cycles

from compare import duck

SCHEMA = "poll_id long, source_id long, requested_at timestamp, row_offset long, http_status int, body string"


def parsed(rows) -> dict:
    """Rows by key, their last column as parsed JSON; no key may come twice."""
    out = {}
    for row in rows:
        key = tuple(row[:-1])
        assert key not in out
        out[key] = None if row[-1] is None else json.loads(row[-1])
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, sql", [
                                       ("source_change_feed", cycles.SOURCE_CHANGE_FEED_SQL)])
def test_matches_duckdb(spark, data_dir, name, sql, tables):
    folder = str(data_dir / tables)
    got = parsed(getattr(R, name)(spark, folder).collect())
    assert got and got == parsed(duck(folder).execute(sql).fetchall())


def polls(spark, *answers):
    """Made-up requests, a minute apart: (source, row_offset, ids of the trees or an error status)."""
    start = datetime(2024, 1, 1)
    return spark.createDataFrame([
        (i, source, start + timedelta(minutes=i), offset, found if isinstance(found, int) else 200,
         "<html>" if isinstance(found, int) else json.dumps({"results": [
             {"idbase": x[0], "hauteurenm": len(x)} for x in found]}))
        for i, (source, offset, found) in enumerate(answers)], SCHEMA)


ANSWERS = [(1, 0, ["a", "b"]), (2, 0, ["z"]), (1, 2, 503), (1, 2, ["c"]), (1, 2, ["c"]),  # asked again
           (1, 3, ["d", "e"]), (2, 1, []), (1, 5, []), (1, 0, ["b", "cc"]), (1, 2, ["e"]), (1, 3, []),
           (2, 0, []), (1, 0, ["b"]), (2, 0, ["z"]), (2, 1, [])]


def test_changes_between_complete_readings(spark):
    changes = cycles.source_change_feed(polls(spark, *ANSWERS))
    got = {(r.source_id, r.cycle, r.idbase): r.change for r in changes.collect()}
    # Source 1's third reading is unfinished; source 2's second has no trees and its third equals its first.
    assert got == {**{(1, 1, x): "added" for x in "abcde"}, (2, 1, "z"): "added",
                   (1, 2, "a"): "removed", (1, 2, "d"): "removed", (1, 2, "c"): "changed"}
    early = cycles.apply_changes(None, changes.where("cycle = 1"))
    for left in (cycles.apply_changes(None, changes), cycles.apply_changes(early, changes.where("cycle > 1"))):
        assert sorted((r.source_id, r.idbase) for r in left.collect()) == [(1, "b"), (1, "c"), (1, "e"), (2, "z")]


def test_no_answers(spark):
    assert cycles.source_change_feed(polls(spark, (1, 0, 500))).count() == 0
