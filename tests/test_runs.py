"""Runs of the whole data path: what fails and is repeated ends up as if it had not failed."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from canopy import runners as R
from canopy.plans.runs import MESSAGES, SCHEDULED_RUNS_SQL, DataPath, in_ranges, kafka_offsets, new_ranges

from compare import compare, duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_dir, tables):
    folder = str(data_dir / tables)
    ok, why = compare(R.scheduled_runs(spark, folder), duck(folder), SCHEDULED_RUNS_SQL)
    assert ok, why


class Failing(DataPath):
    """Each step of each run fails twice: halfway, and again before it is recorded."""

    def __init__(self, *args):
        super().__init__(*args)
        self.failures = set()

    def _once(self, *failure):
        if failure not in self.failures:
            self.failures.add(failure)
            raise RuntimeError("made to fail")

    def _replace(self, rows, name, run):
        super()._replace(rows, name, run)
        self._once(name, run)

    def report(self, pages, run, run_ts):
        self._once("report", run)
        super().report(pages, run, run_ts)

    def finish(self, step, run):
        self._once("finish", step, run)
        super().finish(step, run)


def made_up_pages(spark, count):
    body = lambda i: json.dumps({"results": [{"idbase": f"{i}.{k}", "arrondissement": "AB"[k % 2], "espece": "alba",
                                              "hauteurenm": 3.0 + k, "remarquable": "OUI", "geo_point_2d": {"lon": 3.1, "lat": 47.3}}
                                             for k in range(4)]})
    return spark.createDataFrame([(i, i * 4, datetime(2024, 1, 1 + i, tzinfo=timezone.utc), 503 if i == 2 else 200, body(i))
                                  for i in range(count)], "page_id long, page_offset long, fetched_at timestamp, http_status int, body string")


def test_messages_sent_twice_land_once(spark):
    """Made-up messages: the second send of a record has the same headers."""
    rows = [(b"a", [("id", b"1")], 0, 5), (b"a", [("id", b"1")], 1, 2), (b"b", [("id", b"2")], 0, 6), (b"c", None, 0, 7), (b"c", None, 0, 8)]
    messages = spark.createDataFrame([(*r, "") for r in rows], MESSAGES)
    taken = spark.createDataFrame([(0, 4), (0, 6)], "partition int, stop long")
    ranges = new_ranges(messages, taken)
    assert sorted(map(tuple, ranges.collect())) == [(0, 6, 9), (1, 0, 3)]
    assert sorted(bytes(r.value) for r in in_ranges(messages, ranges).collect()) == [b"a", b"b", b"c", b"c"]
    assert new_ranges(messages, ranges.unionByName(taken, allowMissingColumns=True)).isEmpty()
    options = kafka_offsets(ranges.orderBy("partition"), "trees")
    assert json.loads(options["startingOffsets"]) == {"trees": {"0": 6, "1": 0}}
    assert json.loads(options["endingOffsets"]) == {"trees": {"0": 9, "1": 3}}
