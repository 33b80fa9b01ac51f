"""Decoding API pages and topic messages into tree records, and back.

Every function here returns a Column or takes and returns a DataFrame of
the same kind, so one definition serves batch and streaming frames.  All
parsing stays inside Spark's JSON reader: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.schemas import MEASURE_FIELDS, SCALAR_FIELDS, WIRE_FIELDS, WIRE_SCHEMA

PAGE_SCHEMA = "results array<string>"


def decode_utf8(value: Column) -> Column:
    """The message bytes as text.  The cast never fails on bad bytes."""
    return value.cast("string")


def valid_utf8(text: Column) -> Column:
    """True when the decoded text came from valid UTF-8 bytes."""
    return F.call_function("is_valid_utf8", text)


def one_json_value(text: Column) -> Column:
    """True when the text is exactly one JSON value, with nothing before or after it.

    Spark's reader stops at the end of the first value.  The text is therefore
    read as the first element of an array whose second is the text's own hash:
    text that goes on after its value, or closes the array itself, can't put
    that hash in second place.  The token NaN is accepted, single quotes aren't.
    """
    mark = F.xxhash64(text).cast("string")
    read = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>",
                       {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(read) == 2) & (F.get(read, F.lit(1)) == mark), F.lit(False))


def parse_wire(text: Column) -> Column:
    """Parse one wire record permissively against the declared schema.

    Unknown or wrongly cased fields are ignored, a field of the wrong type is
    NULL on its own, and broken or empty text gives NULL.  Spark's reader also
    reads a quoted "NaN" or "Infinity" as a number; ``flatten_record`` undoes
    that, so only JSON numbers (the bare NaN token included) become doubles.
    """
    return F.from_json(text, WIRE_SCHEMA)


# The wire schema with the doubles read as VARIANT, which keeps each value's
# JSON type.  Only consulted for the rare non-finite doubles.
_TYPED_SCHEMA = (
    "struct<" + ", ".join(
        f"{f.name}: variant" if f.dataType.simpleString() == "double" else
        f"{f.name}: struct<lon: variant, lat: variant>" if f.name == "geo_point_2d" else
        f"{f.name}: string" for f in WIRE_SCHEMA.fields) + ">")

_JSON_NUMBER = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"


def json_number(v: Column) -> Column:
    """A VARIANT holding a JSON number as a double; any other type gives NULL."""
    return F.when(F.call_function("schema_of_variant", v).rlike(_JSON_NUMBER),
                  F.call_function("variant_get", v, F.lit("$"), F.lit("double")))


def _number_only(value: Column, text: Column, path: list[str]) -> Column:
    """``value`` unless it is non-finite and came from a JSON string.

    The text is parsed a second time only on those rows: the branch is not
    shared by every row, so Spark does not hoist it out of the CASE.
    """
    typed = F.from_json(text, _TYPED_SCHEMA)
    for step in path:
        typed = typed.getField(step)
    odd = F.isnan(value) | (F.abs(value) == float("inf"))
    return F.when(odd, json_number(typed)).otherwise(value)


def flatten_record(df: DataFrame, record: str = "record", keep: list[str] | None = None,
                   text: str | None = None) -> DataFrame:
    """Promote the record's scalar fields to columns and split its point.

    A NULL record gives NULL in all 17 columns; a NULL point gives NULL lon
    and lat.  ``keep`` names columns of ``df`` to carry in front.  With
    ``text``, the column holding the record's JSON text, a non-finite double
    that was written as a JSON string becomes NULL.
    """
    keep = keep or []
    rec = F.col(record)
    point = rec.getField("geo_point_2d")

    def number(value: Column, path: list[str]) -> Column:
        return _number_only(value, F.col(text), path) if text else value

    cols = [F.col(k) for k in keep]
    cols += [(number(rec.getField(name), [name]) if name in MEASURE_FIELDS else rec.getField(name))
             .alias(name) for name in SCALAR_FIELDS]
    cols += [number(point.getField("lon"), ["geo_point_2d", "lon"]).alias("lon"),
             number(point.getField("lat"), ["geo_point_2d", "lat"]).alias("lat")]
    return df.select(*cols)


def parse_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Kafka frames to flat landing records, one row per message."""
    keep = keep or []
    text = decode_utf8(F.col("value"))
    # Invalid UTF-8, or more than one JSON value, gives a NULL record, whatever
    # the first value would parse to.
    good = valid_utf8(text) & one_json_value(text)
    parsed = messages.select(*keep, F.when(good, parse_wire(text)).alias("record"),
                             text.alias("_text"))
    return flatten_record(parsed, "record", keep, text="_text")


def top_level_map(text: Column) -> Column:
    """The top-level fields of a JSON object as a map of raw texts.

    NULL when the text is not one JSON object; uses the same reader options
    as the record parser, so the token NaN is accepted here too.
    """
    return F.from_json(text, "map<string,string>")


def page_results(body: Column) -> Column:
    """The results array of a page body, as raw JSON texts.

    NULL when the body is not one JSON object or results is not an array.
    """
    return F.when(one_json_value(body), F.from_json(body, PAGE_SCHEMA).getField("results"))


def bare_non_finite(text: Column) -> Column:
    """Write NaN and infinities of the numeric wire fields as bare tokens.

    Spark's JSON writer quotes them, which would turn a number into a string;
    the reader accepts the bare tokens, so the value round-trips unchanged.
    """
    fixed = F.regexp_replace(
        text, r'(?<!\\)"(circonferenceencm|hauteurenm|lon|lat)":"(NaN|Infinity|-Infinity)"',
        '"$1":$2')
    # A plain substring test spares the regex on the texts that need nothing.
    return F.when(text.contains('":"NaN"') | text.contains('Infinity"'), fixed).otherwise(text)


def _numbers_bare(text: Column, typed: Column) -> Column:
    """``bare_non_finite`` for the fields that were numbers; quoted ones stay text."""
    for path in ("circonferenceencm", "hauteurenm", "geo_point_2d.lon", "geo_point_2d.lat"):
        value = F.call_function("try_variant_get", typed, F.lit("$." + path), F.lit("variant"))
        number = F.call_function("schema_of_variant", value).rlike(_JSON_NUMBER)
        text = F.when(number, F.regexp_replace(
            text, rf'(?<!\\)"({path.rpartition(".")[2]})":"(NaN|Infinity|-Infinity)"', '"$1":$2')) \
            .otherwise(text)
    return text


def explode_results(pages: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """One row per element of each page's results array: keep..., pos, element.

    A missing, non-array or empty results field gives no rows.  Elements are
    JSON texts as Spark's reader re-writes them (compact, key order kept).
    """
    keep = keep or []
    parsed = pages.select(*keep, F.col(body).alias("_body"),
                          page_results(F.col(body)).alias("_raw"))
    # The string reader gives a JSON string element as its bare text, and writes
    # the tokens NaN and Infinity as strings.  Pages holding such elements are
    # re-read as VARIANT, which keeps types; all other elements keep their text.
    raw = F.col("_raw")

    def non_finite(x: Column) -> Column:
        return x.contains('":"NaN"') | x.contains('Infinity"')

    odd = F.exists(raw, lambda x: x.isNotNull() & (~x.startswith("{") | non_finite(x)))
    typed = F.from_json(F.col("_body"), "results array<variant>").getField("results")
    res = F.when(odd, F.transform(
        raw, lambda x, i: F.when(x.isNull(), x).when(~x.startswith("{"), F.to_json(typed[i]))
        .when(non_finite(x), _numbers_bare(x, typed[i])).otherwise(x))).otherwise(raw)
    # An outer explode, then dropping pages without elements: for a plain
    # explode Catalyst infers a non-empty filter that repeats the whole
    # results expression, parsing every body again.
    return (parsed.select(*keep, res.alias("_results"))
            .select(*keep, F.posexplode_outer("_results").alias("pos", "element"))
            .where(F.col("pos").isNotNull()))


def encode_record(landed: DataFrame) -> DataFrame:
    """Serialise flat records back into wire JSON bytes, one per row.

    Nulls are written as null, the point is rebuilt as an object (null when
    both coordinates are NULL), and non-finite measures are written as the
    bare tokens the JSON reader accepts.
    """
    point = F.when(F.col("lon").isNull() & F.col("lat").isNull(), F.lit(None)).otherwise(
        F.struct(F.col("lon").alias("lon"), F.col("lat").alias("lat")))
    rec = F.struct(*[F.col(n) for n in SCALAR_FIELDS], point.alias("geo_point_2d"))
    text = bare_non_finite(F.to_json(rec, {"ignoreNullFields": "false"}))
    return landed.select(F.encode(text, "UTF-8").alias("value"))


def wire_field_names() -> Column:
    """The 16 wire field names as an array literal."""
    return F.array(*[F.lit(n) for n in WIRE_FIELDS])


__all__ = [
    "decode_utf8", "valid_utf8", "parse_wire", "flatten_record",
    "parse_messages", "top_level_map", "one_json_value", "page_results",
    "explode_results", "encode_record", "wire_field_names", "bare_non_finite", "json_number",
]
