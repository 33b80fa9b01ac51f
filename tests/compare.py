"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["landed_trees", "tree_messages", "source_polls", "tree_pages", "district_count_history",
          "species_count_history", "height_stats_history", "remarkable_history",
          "location_history"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    got = bag(spark_df.collect())
    want = bag(con.execute(sql).fetchall())
    if got == want:
        return True, ""
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, f"rows spark={sum(got.values())} duckdb={sum(want.values())} " \
                  f"spark-only={extra} duckdb-only={missing}"
