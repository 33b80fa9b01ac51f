"""Lenient reading of misshapen messages.  All messages are made up for the tests."""

from __future__ import annotations

import json
import re

from canopy import runners as R
from canopy.plans.repair import message_repair
from canopy.schemas import LANDING_COLUMNS, MEASURE_FIELDS, MESSAGE_SCHEMA, SCALAR_FIELDS


def _frames(spark, texts):
    rows = [(None, None if t is None else bytearray(t if isinstance(t, bytes) else t.encode()), "t", 0, i, None, 0)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


CASES = [
    ('[{"idbase": "1", "hauteurenm": 5}]', {"idbase": "1", "hauteurenm": 5.0}),
    ('[{"idbase": "1"}, {"idbase": "2"}]', None),
    ('["{\\"idbase\\": 1}"]', None),
    ('[[{"idbase": "1"}]]', None),
    ('{"IdBase": "1", "IDBASE": "2"}', {"idbase": "2"}),
    ('{"idbase": null, "IDBASE": "2"}', None),
    ('{"idbase": "7", "IDBASE": "2"}', None),
    ('{"idbase": "1", "hauteurenm": " 1.5e1\\n"}', {"idbase": "1", "hauteurenm": 15.0}),
    ('{"idbase": "1", "hauteurenm": "12 m"}', None),
    ('{"idbase": "1", "hauteurenm": "NaN"}', None),
    ('{"idbase": "1", "hauteurenm": "012"}', None),
    ('{"Hauteurenm": [12]}', None),
    ('{"geo_point_2d": [3.1, 47.3]}', {"lon": 3.1, "lat": 47.3}),
    ('{"geo_point_2d": [3.1, "47.3"]}', None),
    ('{"geo_point_2d": [3.1, 47.3, 1]}', None),
    ('{"geo_point_2d": {"lon": "3.1", "lat": 47.3}}', {"lon": 3.1, "lat": 47.3}),
    ('{"geo_point_2d": {"LON": 3.1, "lat": 47.3}}', None),
    ('{"Geo_Point_2D": {"lon": 3.1, "lat": "x"}, "GENRE": 12.5}', {"lon": 3.1, "genre": "12.5"}),
    ('{"IDBASE": "1"} x', None), ('{"IDBASE": "1"', None), (b'{"IDBASE": "\xff"}', None),
    ("", None), (None, None), ("[]", None), ("[null]", None), ("12", None),
]


def test_each_shape(spark):
    got = {r.offset: {c: r[c] for c in LANDING_COLUMNS if r[c] is not None}
           for r in message_repair(_frames(spark, [t for t, _ in CASES])).collect()}
    assert got == {i: want for i, (_, want) in enumerate(CASES) if want is not None}


def _lenient(value: bytes | None) -> dict:
    """The lenient reading with Python's own JSON reader."""
    try:
        record = json.loads(value.decode())
    except (AttributeError, ValueError):
        return {}
    if isinstance(record, list) and len(record) == 1:
        record = record[0]
    if not isinstance(record, dict):
        return {}

    def field(name):
        alike = sorted(k for k in record if k.lower() == name)
        return record.get(name if name in record else alike[0]) if alike else None

    def number(x):
        if isinstance(x, str) and re.fullmatch(r"\s*-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\s*", x):
            return float(x)
        return float(x) if type(x) in (int, float) else None

    out = {c: number(field(c)) if c in MEASURE_FIELDS else field(c) for c in SCALAR_FIELDS}
    point = field("geo_point_2d")
    if isinstance(point, list):
        point = dict(zip(("lon", "lat"), point)) if [type(x) in (int, float) for x in point] == [True] * 2 else None
    if isinstance(point, dict):
        out |= {c: number(point.get(c)) for c in ("lon", "lat")}
    return out


def test_whole_topics_against_another_reader(spark, data_dir):
    for tables in ("sf0.01", "odd"):
        folder = str(data_dir / tables)
        values = {}
        for r in R._messages(spark, folder).select("partition", "offset", "value").collect():
            values.setdefault((r[0], r[1]), []).append(r.value)
        want = []
        for r in R.parse_messages(spark, folder).collect():
            for value in set(map(lambda v: None if v is None else bytes(v), values[r.partition, r.offset])):
                found = _lenient(value)
                filled = {c: str(r[c] if r[c] is not None else found.get(c)) for c in LANDING_COLUMNS}
                if filled != {c: str(r[c]) for c in LANDING_COLUMNS}:
                    want.append((str(r.partition), str(r.offset), *filled.values()))
        got = [tuple(map(str, r)) for r in R.message_repair(spark, folder).collect()]
        assert sorted(got) == sorted(want)
