"""Parsing of message values and the encode/parse round trip."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from canopy.functions.decode import encode_record, parse_messages
from canopy.schemas import LANDING_COLUMNS


def _frames(spark, values):
    rows = [(v, "t", 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")


def test_parse_rules(spark):
    # Made-up wire records covering each parsing rule.
    values = [
        b'{"idbase": 7, "hauteurenm": NaN, "circonferenceencm": "12", "espece": "alba"}',
        b'{"idbase": "2", "Espece": "x", "circonferenceencm": 3, "geo_point_2d": [2.3, 48.8]}',
        b'{"idbase": "3", "geo_point_2d": {"lon": 2.5}, "extra": 1}',
        b'{"idbase": "9", "hauteurenm": "NaN", "circonferenceencm": 12, "geo_point_2d": {"lon": "2", "lat": 1e400}}',
        b'{"idbase": "4", "espece": "tr',
        b"[1, 2]",
        b"",
        None,
        b'{"idbase": "5\xff"}',
        b"{}",
    ]
    out = {r.offset: r for r in parse_messages(_frames(spark, values), keep=["offset"]).collect()}
    assert out[0].idbase == "7" and math.isnan(out[0].hauteurenm)
    assert out[0].circonferenceencm is None and out[0].espece == "alba"
    assert out[1].espece is None and out[1].circonferenceencm == 3.0
    assert out[1].lon is None and out[1].lat is None and out[1].idbase == "2"
    assert out[2].lon == 2.5 and out[2].lat is None
    assert out[3].hauteurenm is None and out[3].circonferenceencm == 12.0
    assert out[3].lon is None and out[3].lat == float("inf")
    for i in (4, 5, 6, 7, 8, 9):
        assert all(getattr(out[i], c) is None for c in LANDING_COLUMNS), i


def test_encode_parse_round_trip(spark, data_dir):
    landed = spark.read.parquet(str(data_dir / "sf0.001" / "landed_trees.parquet"))
    landed = landed.select(*LANDING_COLUMNS)
    encoded = encode_record(landed)
    frames = encoded.select("value", F.lit("t").alias("topic"))
    back = parse_messages(frames)
    assert back.exceptAll(landed).count() == 0 and landed.exceptAll(back).count() == 0
    assert encoded.count() == landed.count()


def test_page_elements_are_json_text(spark):
    import json
    from canopy.functions.decode import explode_results
    # A made-up page mixing element types, and one with a NaN measure.
    body = '{"results": ["abc", 7, null, {"b": 1, "a": "x"}, true, [1, 2], 2.50]}'
    body2 = '{"total_count": 1, "results": [{"idbase": "1", "hauteurenm": NaN}]}'
    pages = spark.createDataFrame([(1, body), (2, body2)], "page_id long, body string")
    got = {(r.page_id, r.pos): r.element for r in explode_results(pages, keep=["page_id"]).collect()}
    assert json.loads(got[(1, 0)]) == "abc"
    assert json.loads(got[(1, 1)]) == 7 and got[(1, 2)] is None
    assert got[(1, 3)] == '{"b":1,"a":"x"}'
    assert json.loads(got[(1, 4)]) is True and json.loads(got[(1, 5)]) == [1, 2]
    assert json.loads(got[(1, 6)]) == 2.5
    assert got[(2, 0)] == '{"idbase":"1","hauteurenm":NaN}'


def test_quoted_nan_on_a_page_stays_text(spark):
    from canopy.functions.decode import explode_results
    # A made-up page with the same word as a number and as a text.
    body = '{"results": [{"idbase": "1", "hauteurenm": "NaN", "circonferenceencm": NaN}]}'
    pages = spark.createDataFrame([(body,)], "body string")
    element = explode_results(pages).first().element
    assert element == '{"idbase":"1","hauteurenm":"NaN","circonferenceencm":NaN}'
    row = parse_messages(_frames(spark, [element.encode()])).first()
    assert row.hauteurenm is None and math.isnan(row.circonferenceencm)
