"""Filters, grouped counts, statistics and orderings used by the reports.

Every aggregate here is a plain ``groupBy().agg()``, which Spark plans as a
partial aggregate before the shuffle and a final one after it, so a hot key
is reduced to one row per input partition before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from canopy.schemas import LANDING_COLUMNS, NAMED_BINDING, POSITIONAL_NAMES


def rename_landed(df: DataFrame, binding: str = "name") -> DataFrame:
    """Give the 17 landing columns their analytic names.

    ``binding="name"`` maps each column by meaning.  ``"position"`` maps the
    i-th landing column to the i-th analytic name, which puts circumference
    under ``hauteur`` and height under ``circonference``, as a reader that
    binds a header file by position does.
    """
    if binding == "name":
        return df.select(*[F.col(c).alias(NAMED_BINDING[c]) for c in LANDING_COLUMNS],
                         *[c for c in df.columns if c not in LANDING_COLUMNS])
    if binding == "position":
        return df.select(*[F.col(c).alias(n) for c, n in zip(LANDING_COLUMNS, POSITIONAL_NAMES)],
                         *[c for c in df.columns if c not in LANDING_COLUMNS])
    raise ValueError(f"unknown binding {binding!r}")


def filter_measured(df: DataFrame, measure: str) -> DataFrame:
    """Rows whose measure is not NULL; zero, negative and NaN stay."""
    return df.where(F.col(measure).isNotNull())


def filter_located(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows with both coordinates not NULL; NaN counts as present."""
    return df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())


def having_support(groups: DataFrame, threshold: int = 5, count: str = "count") -> DataFrame:
    """Groups whose count is strictly above the threshold."""
    return groups.where(F.col(count) > threshold)


def count_by(df: DataFrame, key: str | list[str], name: str = "count") -> DataFrame:
    """Rows per key; NULL is an ordinary key."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def measure_stats(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Unrounded mean, maximum, minimum and row count of a measure per key."""
    m = F.col(measure)
    return df.groupBy(key).agg(F.avg(m).alias("avg_height"), F.max(m).alias("max_height"),
                               F.min(m).alias("min_height"), F.count(F.lit(1)).alias("count"))


def conditional_count(df: DataFrame, key: str, predicate: Column,
                      total: str = "total_trees", matching: str = "remarkable_trees") -> DataFrame:
    """Total rows and rows matching the predicate per key, in one pass.

    A NULL predicate counts as not matching, so a group without matches has 0.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(total),
        F.count(F.when(predicate, F.lit(1))).alias(matching))


def top_k(df: DataFrame, by: str, key: str, k: int = 50) -> DataFrame:
    """The k rows with the largest ``by``; ties by key ascending, NULL last.

    Spark plans this as a per-partition top-k and one merge of k rows each.
    """
    return df.orderBy(F.col(by).desc(), F.col(key).asc_nulls_last()).limit(k)


def sort_by_measure(df: DataFrame, by: str = "avg_height") -> DataFrame:
    """Groups by a measure, descending (NaN first, as Spark ranks NaN highest)."""
    return df.orderBy(F.col(by).desc())


def sort_by_time(history: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Ascending by snapshot time, NULL last."""
    return history.orderBy(F.col(ts).asc_nulls_last())


def sort_by_count(history: DataFrame, count: str = "count") -> DataFrame:
    """Descending by count, NULL first."""
    return history.orderBy(F.col(count).desc_nulls_first())


def observe_rows(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in when the frame is next evaluated."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs
