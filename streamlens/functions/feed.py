"""Flight-feed records: parsing, validation, classification and encoding.

A feed line is meant to be one JSON object with the seven keys below.  The
line is parsed once with ``from_json`` into ``VARIANT`` fields, which keeps
each value's JSON type; a key whose type is wrong (for example a number sent
as text) then yields null for that column only and marks the message
malformed, while a ``NaN`` literal, extra keys and missing keys are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four whitespace characters JSON allows around a value.
JSON_SPACE = " \t\r\n"

# The seven record keys and their column types, in the feed's own order.
FEED_FIELDS: list[tuple[str, str]] = [
    ("callsign", "string"),
    ("country", "string"),
    ("longitude", "double"),
    ("latitude", "double"),
    ("velocity", "double"),
    ("vertical_rate", "double"),
    ("on_ground", "boolean"),
]

# The six keys the original feed sends, in its order.
WIRE_FIELDS: list[str] = [
    "callsign", "country", "longitude", "latitude", "velocity", "vertical_rate",
]

# Reference rectangle over the Iberian peninsula, in degrees (edges included).
IBERIA = {
    "lat_min": 36.173357,
    "lat_max": 44.024422,
    "lon_min": -10.137019,
    "lon_max": 1.736138,
}

_CORRUPT = "_corrupt_line"
# Strict JSON: no single-quoted strings; NaN and Infinity literals stay allowed.
_JSON_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}
# The line is parsed inside a wrapper object, so that text after the line's
# own object breaks the wrapper instead of being ignored.
_ALL_FIELDS = tuple(name for name, _ in FEED_FIELDS)


def feed_json(value: Column | str, fields: tuple[str, ...] = _ALL_FIELDS) -> Column:
    """The raw parse of a feed line: one ``VARIANT`` per key plus the
    corrupt-record text.  Materialise it in its own projection and pass it
    to :func:`feed_fields`, so each line is parsed once."""
    schema = ("line struct<" + ", ".join(f"{name}: variant" for name in fields)
              + f">, `~end` int, {_CORRUPT} string")
    line = F.col(value) if isinstance(value, str) else value
    wrapped = F.concat(F.lit('{"line":'), line, F.lit(',"~end":1}'))
    return F.from_json(wrapped, schema, _JSON_OPTIONS)


def feed_fields(raw: Column, value: Column | str, fields: tuple[str, ...] = _ALL_FIELDS) -> Column:
    """Typed fields and validity flags from :func:`feed_json`'s output.

    The struct holds ``callsign, country, longitude, latitude, velocity,
    vertical_rate, on_ground`` and:

    * ``is_object``: the line is exactly one JSON object;
    * ``bad_field``: it is an object but one of the seven keys has the wrong
      JSON type (that column is null);
    * ``malformed``: ``not is_object or bad_field``.

    Lines that are not an object give all seven columns null.  With fewer
    ``fields``, only these are given and judged.
    """
    line = F.col(value) if isinstance(value, str) else value
    stripped = F.btrim(line, F.lit(JSON_SPACE))
    is_object = F.coalesce(
        raw.isNotNull()
        & raw.getField(_CORRUPT).isNull()
        & raw.getField("line").isNotNull()
        & (raw.getField("~end") == 1)
        & stripped.startswith("{")
        & stripped.endswith("}"),
        F.lit(False),
    )
    typed = []
    bad = []
    for name, kind in FEED_FIELDS:
        if name not in fields:
            continue
        v = raw.getField("line").getField(name)
        ok = _accepted(v, kind)
        value_ok = is_object & (v.isNull() | ok)
        typed.append(F.when(value_ok, F.try_variant_get(v, "$", kind)).alias(name))
        bad.append(v.isNotNull() & ~ok)
    bad_field = is_object & _any(bad)
    return F.struct(
        *typed,
        is_object.alias("is_object"),
        bad_field.alias("bad_field"),
        (~is_object | bad_field).alias("malformed"),
    )


def parse_feed_line(value: Column | str) -> Column:
    """Parse a feed line into the struct described in :func:`feed_fields`."""
    return feed_fields(feed_json(value), value)


def _accepted(v: Column, kind: str) -> Column:
    t = F.schema_of_variant(v)
    if kind == "string":
        return t.isin("STRING", "VOID")
    if kind == "double":
        return t.isin("BIGINT", "DOUBLE", "FLOAT", "VOID") | t.startswith("DECIMAL")
    return t.isin("BOOLEAN", "VOID")


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def feed_reject_reason(parsed: Column) -> Column:
    """'not_object', 'bad_field' or null for a parsed line."""
    return (
        F.when(~parsed.getField("is_object"), F.lit("not_object"))
        .when(parsed.getField("bad_field"), F.lit("bad_field"))
    )


def usable_callsign(callsign: Column | str) -> Column:
    """A usable callsign is non-null and not all spaces (padding is kept)."""
    c = F.col(callsign) if isinstance(callsign, str) else callsign
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def vertical_state(rate: Column | str) -> Column:
    """-1 when descending, 1 when climbing (NaN counts as climbing), 0 level.

    Null stays null.  ``signum`` is not used: it yields a double and keeps NaN.
    """
    r = F.col(rate) if isinstance(rate, str) else rate
    return (
        F.when(r.isNull(), F.lit(None))
        .when(F.isnan(r) | (r > 0), F.lit(1))
        .when(r < 0, F.lit(-1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def in_rectangle(
    latitude: Column | str,
    longitude: Column | str,
    lat_min: float = IBERIA["lat_min"],
    lat_max: float = IBERIA["lat_max"],
    lon_min: float = IBERIA["lon_min"],
    lon_max: float = IBERIA["lon_max"],
) -> Column:
    """True when the position lies inside the rectangle, edges included.

    Null or NaN coordinates are outside (the result is False, never null).
    """
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    lon = F.col(longitude) if isinstance(longitude, str) else longitude
    inside = (
        lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
        & lat.between(lat_min, lat_max) & lon.between(lon_min, lon_max)
    )
    return F.coalesce(inside, F.lit(False))


def encode_record(**fields: Column) -> Column:
    """One JSON object with the given keys; null values are written as null.

    Not-a-number is written as the ``NaN`` literal, which the feed's parser
    reads back, not as text.
    """
    numbers = {name for name, kind in FEED_FIELDS if kind == "double"}
    options = {"ignoreNullFields": "false"}
    whole = F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]), options)
    pairs = []
    for k, c in fields.items():
        pair = F.regexp_extract(F.to_json(F.struct(c.alias(k)), options), r"(?s)^\{(.*)\}$", 1)
        pairs.append(F.when(F.isnan(c), F.lit(f'"{k}":NaN')).otherwise(pair) if k in numbers else pair)
    odd = [F.coalesce(F.isnan(c), F.lit(False)) for k, c in fields.items() if k in numbers]
    if not odd:
        return whole
    return F.when(_any(odd), F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))).otherwise(whole)
