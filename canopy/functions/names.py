"""Folding of free-text names: species, districts, genera and streets.

Spark has no Unicode normalisation function, so folding runs as an Arrow
batched UDF.  Callers apply it to the distinct spellings of an already
aggregated frame, never to every row, so its cost does not grow with the
table.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")
# The same white space in Spark's patterns, which match only ASCII by default.
_OUTER_SPACES = r"(?U)^\s+|\s+$"

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_text(value: str | None, case: str, hybrid_sign: bool) -> str | None:
    """NFC, optional multiplication sign to x, case fold, trim, one inner space."""
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value)
    if hybrid_sign:
        text = text.replace("×", "x")
    text = text.upper() if case == "upper" else text.lower()
    text = _SPACES.sub(" ", text).strip()
    return text or None


def _fold_series(values: pd.Series, case: str, hybrid_sign: bool) -> pd.Series:
    return values.map(lambda v: fold_text(v, case, hybrid_sign) if isinstance(v, str) else None)


@F.pandas_udf(T.StringType())
def _fold_species(values: pd.Series) -> pd.Series:
    return _fold_series(values, "lower", True)


@F.pandas_udf(T.StringType())
def _fold_district(values: pd.Series) -> pd.Series:
    return _fold_series(values, "upper", True)


@F.pandas_udf(T.StringType())
def _fold_genus(values: pd.Series) -> pd.Series:
    return _fold_series(values, "lower", False)


def canonical_species(col: Column) -> Column:
    """Species in NFC, hybrid sign as x, lower case, trimmed, single spaced."""
    return _fold_species(col)


def canonical_district(col: Column) -> Column:
    """District in NFC, hybrid sign as x, upper case, trimmed, single spaced."""
    return _fold_district(col)


def canonical_genus(col: Column) -> Column:
    """Genus in NFC, lower case, trimmed, single spaced."""
    return _fold_genus(col)


def street_of(address: Column) -> Column:
    """The street of an address: text before the first comma or line break,
    without a leading house number, trimmed, upper case; empty gives NULL."""
    head = F.regexp_extract(address, r"^[^,\r\n]*", 0)
    head = F.regexp_replace(head, r"(?U)^[0-9]+\s+", "")
    head = F.upper(F.regexp_replace(head, _OUTER_SPACES, ""))
    return F.when(head == "", F.lit(None)).otherwise(head)


def is_yes_loose(flag: Column) -> Column:
    """True when the flag, trimmed and ignoring case, is oui."""
    return F.coalesce(F.lower(F.regexp_replace(flag, _OUTER_SPACES, "")) == "oui", F.lit(False))


def yes_or_no(flag: Column) -> Column:
    """True for oui and false for non, trimmed and in any case; NULL for all else."""
    text = F.lower(F.regexp_replace(flag, _OUTER_SPACES, ""))
    return F.when(text == "oui", True).when(text == "non", False)
