"""UTC timestamp arithmetic and formatting, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
FOREVER = timedelta.max

_EPOCH_TO_MONDAY = 4 * DAY
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_TIME = rf"\A\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?{_ISO_ZONE}?\z"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` for Spark intervals, windows, watermarks and triggers, e.g. ``2.5 seconds``."""
    return f"{duration.total_seconds():f}".rstrip("0").removesuffix(".") + " seconds"


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``. Exact for negative and very large values."""
    value = col(value) if isinstance(value, str) else value
    return value - pmod(value, step)


def floor_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned time bucket of length ``duration``."""
    return timestamp_micros(
        floor_to_multiple(unix_micros(timestamp), to_micros(duration))
    )


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift ``timestamp`` by exactly ``duration``, regardless of daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def week_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its week, Monday 00:00 UTC."""
    return shift_time(
        floor_time(shift_time(timestamp, -_EPOCH_TO_MONDAY), WEEK), _EPOCH_TO_MONDAY
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return date_from_unix_date(
        (floor_to_multiple(unix_seconds(timestamp), 86400) / 86400).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), 86400) / 3600).cast("int")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping fractional seconds.

    Uses ``timestamp_ntz`` because ``date_format`` always applies the session time zone.
    """
    return timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("timestamp_ntz '1970-01-01'")
    ).cast("string")


def format_iso(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as producers do: ISO-8601 in UTC, with no offset and six fractional digits if nonzero."""
    micros = pmod(unix_micros(timestamp), 1_000_000)
    fraction = when(
        micros > 0, concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    ).otherwise("")
    return concat(
        replace(format_utc_timestamp(timestamp), lit(" "), lit("T")), fraction
    )


def parse_iso(text: Column, time_zone: str = "UTC") -> Column:
    """Parse an ISO-8601 timestamp, assuming ``time_zone`` if it has no offset. Return null for invalid input.

    The format is validated first because Spark's cast also accepts year-only, date-only and time-only strings.
    """
    with_seconds = regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    zone_suffix = when(text.rlike(_ISO_ZONE + r"\z"), "").otherwise(time_zone)
    return when(
        text.rlike(_ISO_TIME), concat(with_seconds, zone_suffix).try_cast("timestamp")
    )
