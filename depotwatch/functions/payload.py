"""Parsing and serialization of JSON sensor payloads."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    map_from_entries,
    struct,
    substring_index,
    to_json,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from depotwatch.config import Sensor
from depotwatch.functions.clock import format_iso, parse_iso

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_utf8(payload: Column) -> Column:
    """Decode a binary payload to a string, or return null if it is not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object.

    Spark's JSON functions ignore anything after the first value. To detect trailing content, wrap the text in
    an array, append a sentinel that it cannot contain, and check that the sentinel is the second element.
    """
    sentinel = xxhash64(text).cast("string")
    elements = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        _STRICT_JSON,
    )
    return text.rlike(r"\A\s*\{") & (get(elements, 1) == sentinel)


def has_canonical_layout(text: Column, sensor: Sensor) -> Column:
    """Check whether ``text`` has exactly the three schema fields, in order, with no escapes or time zone.

    The regex sees invalid UTF-8 bytes as U+FFFD and rejects them, so a match also implies valid UTF-8.
    """
    return text.rlike(
        r'\A\{"gudang_id": ?"[^"\\\x00-\x1f\ufffd]*", ?'
        rf'"{re.escape(sensor.field)}": ?-?(?:0|[1-9]\d{{0,8}}), ?'
        r'"timestamp": ?"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"\}\z'
    )


def parse_canonical_payload(text: Column, time_zone: str = "UTC") -> Column:
    """Parse a canonical payload by splitting on quotes, which is several times faster than :func:`parse_payload`."""

    def segment_after_quote(n: int) -> Column:
        return substring_index(substring_index(text, '"', n + 1), '"', -1)

    digits = substring_index(substring_index(segment_after_quote(6), ",", 1), ":", -1)
    timestamp = substring_index(substring_index(text, '"', -2), '"', 1)
    return _reading_struct(
        segment_after_quote(3),
        digits.try_cast("int"),
        concat(timestamp, lit(time_zone)).try_cast("timestamp"),
    )


def parse_payload(text: Column, sensor: Sensor, time_zone: str = "UTC") -> Column:
    """Parse ``text`` into a struct of ``gudang_id``, ``reading`` and ``event_time``, or null if not a JSON object.

    A field that is missing or has the wrong type becomes null without affecting the other fields.
    Timestamps without an offset are interpreted in ``time_zone``.
    """
    # Bind the parsed object through a one-element array so the JSON is parsed once for all three fields.
    parsed = transform(
        array(from_json(text, sensor.payload_schema, _STRICT_JSON)),
        lambda body: _reading_struct(
            body["gudang_id"],
            body[sensor.field],
            parse_iso(body["timestamp"], time_zone),
        ),
    )[0]
    return when(is_json_object(text), parsed)


def parse_rounded_reading(text: Column, sensor: Sensor) -> Column:
    """Parse a reading given as a JSON number or quoted decimal, rounding to an integer with ties away from zero."""
    as_string, as_double = (
        from_json(text, f"`{sensor.field}` {dtype}", _STRICT_JSON)[sensor.field]
        for dtype in ("string", "double")
    )
    is_numeric = as_double.isNotNull() | as_string.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z")
    return when(is_numeric, as_string.try_cast("decimal(20, 0)").try_cast("int"))


def encode_payload(
    sensor: Sensor, time_zone: str = "UTC", **extra_fields: Column
) -> Column:
    """Serialize ``gudang_id``, ``reading`` and ``event_time`` as a JSON payload, including null fields.

    The timestamp is always in UTC. It gets a ``Z`` suffix if consumers assume a different ``time_zone``.
    """
    body = struct(
        "gudang_id",
        col("reading").alias(sensor.field),
        concat(format_iso("event_time"), lit("" if time_zone == "UTC" else "Z")).alias(
            "timestamp"
        ),
        *[value.alias(name) for name, value in extra_fields.items()],
    )
    return to_json(body, {"ignoreNullFields": "false"})


def encode_headers(*names: str) -> Column:
    """Encode the named columns as message ``headers`` with string values."""
    entries = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in names
    ]
    return array(*entries).alias("headers")


def decode_header(name: str, data_type: str) -> Column:
    """Extract an entry from ``headers`` as a column of the same name, cast to ``data_type``."""
    return map_from_entries("headers")[name].cast("string").cast(data_type).alias(name)


def _reading_struct(
    warehouse_id: Column, reading: Column, event_time: Column
) -> Column:
    return struct(
        warehouse_id.alias("gudang_id"),
        reading.alias("reading"),
        event_time.alias("event_time"),
    )
