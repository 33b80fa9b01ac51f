"""Reports kept day by day, and report runs in a SQL database."""

from __future__ import annotations

import random
import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from canopy import runners as R
from canopy.functions.flags import utc_date
from canopy.plans import daily
from canopy.sources.tables import read_table

from compare import compare, duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, sql", [("daily_report_refresh", daily.DAILY_REPORT_REFRESH_SQL),
                                       ])
def test_matches_duckdb(spark, data_dir, name, sql, tables):
    folder = str(data_dir / tables)
    ok, why = compare(getattr(R, name)(spark, folder), duck(folder), sql)
    assert ok, why


def test_days_in_any_order(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.01")
    landed = read_table(spark, folder, "landed_trees").where("landed_at < '2024-03-07'").cache()
    day = utc_date("landed_at")
    days = [r[0] for r in landed.select(day).distinct().collect()]
    random.Random(1).shuffle(days)
    for d in [*days, days[0]]:
        daily.take_in(landed.where(day == F.lit(d)), scratch)
    con = duck(folder)
    con.execute("CREATE TEMP TABLE early AS FROM landed_trees WHERE landed_at < TIMESTAMPTZ '2024-03-07 00:00:00+00'")
    sql = daily.DAILY_REPORT_REFRESH_SQL.replace("landed_trees", "early")
    ok, why = compare(daily.all_reports(daily.current_reports(spark, scratch)), con, sql)
    assert ok, why
    landed.unpersist()
