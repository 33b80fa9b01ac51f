"""Misshapen messages read leniently, so that what landing lost can be landed again."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.decode import decode_utf8, json_number, one_json_value, parse_messages, valid_utf8
from canopy.schemas import LANDING_COLUMNS, MEASURE_FIELDS, SCALAR_FIELDS

_JSON_NUMBER = r"^[ \t\r\n]*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t\r\n]*$"


def _computed(df: DataFrame) -> DataFrame:
    """The same rows, whose columns later steps read as they are.  Spark would otherwise
    repeat the parsing in every later filter and column that uses its result."""
    return df.select(F.inline_outer(F.array(F.struct(*df.columns))))


def _fields(text: Column, value_type: str) -> Column:
    """Name and value of each top-level field of an object, or of the only object in an array."""
    listed = F.from_json(text, f"array<map<string,{value_type}>>")
    return F.map_entries(F.coalesce(F.from_json(text, f"map<string,{value_type}>"),
                                    F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))))


def _ranks(fields: Column) -> Column:
    """The fields' places, for choosing among several alike: the exact name comes first,
    then other letter cases in code point order; of one name's fields the last counts,
    as in the landing parser."""
    return F.transform(fields, lambda f, i: F.struct(
        F.lower(f["key"]).alias("wire"), (f["key"] != F.lower(f["key"])).alias("other_case"),
        f["key"].alias("name"), (-i).alias("back")))


def _field(fields: str, name: str) -> Column:
    """The value of a wire field among ``fields``, whose ranks are beside them."""
    first = F.array_min(F.filter(f"{fields}_ranks", lambda r: r["wire"] == name))
    return F.get(F.col(fields), -first["back"])["value"]


def _number(value: Column) -> Column:
    """A JSON number, or a string that holds one."""
    text = F.when(F.call_function("schema_of_variant", value) == "STRING",
                  F.call_function("try_variant_get", value, F.lit("$"), F.lit("string")))
    return F.coalesce(json_number(value), F.when(text.rlike(_JSON_NUMBER), F.trim(
        F.translate(text, "\t\r\n", "   ")).try_cast("double")))


def _coordinate(point: Column, name: str, place: int) -> Column:
    """A coordinate of a point given as an object, or as an array of two numbers."""
    member = F.call_function("try_variant_get", point, F.lit(f"$.{name}"), F.lit("variant"))
    pair = F.call_function("try_variant_get", point, F.lit("$"), F.lit("array<variant>"))
    both = (F.size(pair) == 2) & F.forall(pair, lambda x: json_number(x).isNotNull())
    return F.coalesce(_number(member), F.when(both, json_number(F.get(pair, F.lit(place)))))


def message_repair(messages: DataFrame) -> DataFrame:
    """Messages of which a lenient reading finds more than landing does, as it reads them.

    It also accepts an array around a single object, field names in other letter
    case, numbers written as strings, and a point as an array of longitude and
    latitude.  Values that landing finds are never changed, only NULLs are filled.
    Each message is judged on its own, resent copies too.
    """
    strict = _computed(parse_messages(messages, keep=["partition", "offset", "value"]))
    # Only NULLs can be filled, so complete records aren't read again.
    lacking = strict.where(reduce(or_, [F.col(c).isNull() for c in LANDING_COLUMNS]))
    text = decode_utf8(F.col("value"))
    read = _computed(lacking.withColumn("value", F.when(valid_utf8(text) & one_json_value(text), text)))
    read = _computed(read.select("partition", "offset", *LANDING_COLUMNS,
                                 _fields(F.col("value"), "string").alias("texts"),
                                 _fields(F.col("value"), "variant").alias("typed")))
    read = _computed(read.withColumns({f"{c}_ranks": _ranks(F.col(c)) for c in ("texts", "typed")}))
    values = {c: _field("typed" if c in MEASURE_FIELDS else "texts", c) for c in SCALAR_FIELDS}
    found = _computed(read.select("partition", "offset", F.struct(*LANDING_COLUMNS).alias("strict"),
                                  *[v.alias(c) for c, v in values.items()],
                                  _field("typed", "geo_point_2d").alias("point")))
    lenient = {c: _number(F.col(c)) if c in MEASURE_FIELDS else F.col(c) for c in SCALAR_FIELDS}
    lenient |= {"lon": _coordinate(F.col("point"), "lon", 0), "lat": _coordinate(F.col("point"), "lat", 1)}
    both = _computed(found.select("partition", "offset", "strict",
                                  F.struct(*[v.alias(c) for c, v in lenient.items()]).alias("lenient")))
    filled = reduce(or_, [F.col("strict")[c].isNull() & F.col("lenient")[c].isNotNull() for c in LANDING_COLUMNS])
    return both.where(filled).select("partition", "offset", *[
        F.coalesce(F.col("strict")[c], F.col("lenient")[c]).alias(c) for c in LANDING_COLUMNS])
