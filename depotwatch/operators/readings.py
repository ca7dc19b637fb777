"""Decode messages into readings and apply common filters.

A reading is a row of ``kind, gudang_id, reading, kafka_timestamp, event_time``. Everything here
except the aggregations at the end supports both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, unix_micros, when

from depotwatch.config import Sensor, Settings
from depotwatch.functions.clock import MINUTE, to_micros, micros_between
from depotwatch.functions.payload import (
    parse_canonical_payload,
    has_canonical_layout,
    parse_payload,
    decode_utf8,
)
from depotwatch.functions.status import by_kind, is_alert, is_kind

# The columns that identify one physical sensor.
SENSOR_KEYS = ("kind", "gudang_id")


def decode(messages: DataFrame, sensor: Sensor, zone: str = "UTC") -> DataFrame:
    """Add ``kind``, ``gudang_id``, ``reading``, ``event_time`` and ``well_formed`` to every message.

    Malformed payloads never raise or drop rows; unparseable fields are null. Senders write local time in ``zone``.
    Nearly all messages have the canonical layout. Only the rest need UTF-8 validation and JSON parsing.
    """
    is_canonical, canonical_body, fallback_text, body = _build_decode_exprs(
        sensor, zone
    )
    # Spark cannot codegen a projection that parses JSON, so canonical messages are parsed in a separate one.
    preparsed = messages.withColumn("_usual", is_canonical).withColumns(
        {"_cut": canonical_body, "_text": fallback_text}
    )
    parsed = preparsed.withColumn("_parsed", body).drop("_usual", "_cut", "_text")
    # Catalyst inlines a projected expression into every filter that uses it, but not a generator's
    # output. Exploding a one-element array therefore ensures each message is parsed only once.
    bodies = parsed.select(
        lit(sensor.kind).alias("kind"),
        "*",
        expr("explode_outer(array(_parsed)) as _body"),
    )
    return bodies.selectExpr(
        "* except (_parsed, _body)", "_body.*", "_body is not null as well_formed"
    )


@cache
def _build_decode_exprs(
    sensor: Sensor, zone: str
) -> tuple[Column, Column, Column, Column]:
    """Build the expressions for :func:`decode`. Cached because building them takes hundreds of JVM calls."""
    payload = col("payload")
    is_canonical = col("_usual")
    return (
        has_canonical_layout(payload.cast("string"), sensor),
        when(is_canonical, parse_canonical_payload(payload.cast("string"), zone)),
        when(~is_canonical, decode_utf8(payload)),
        coalesce("_cut", parse_payload(col("_text"), sensor, zone)),
    )


def filter_with_warehouse_and_time(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null warehouse and event time. The value may be null."""
    return readings.filter("gudang_id is not null and event_time is not null")


def filter_complete(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null warehouse, event time and value."""
    return filter_with_warehouse_and_time(readings).filter("reading is not null")


def drop_future_dated(
    readings: DataFrame, max_clock_lead: timedelta = MINUTE
) -> DataFrame:
    """Keep readings whose event time is at most ``max_clock_lead`` after their Kafka timestamp."""
    return readings.filter(
        micros_between("kafka_timestamp", "event_time") <= to_micros(max_clock_lead)
    )


def filter_in_range(readings: DataFrame, sensor: Sensor) -> DataFrame:
    """Keep the sensor's complete readings that fall within its valid range."""
    return filter_complete(readings).filter(
        is_kind(sensor) & col("reading").between(*sensor.valid_range)
    )


def threshold_alerts(readings: DataFrame, sensor: Sensor) -> DataFrame:
    """Return the sensor's readings above its limit, including those with no warehouse or event time."""
    return readings.filter(is_alert(sensor))


def points(readings: DataFrame) -> DataFrame:
    """Deduplicate to the maximum ``reading`` per ``kind``, ``gudang_id`` and timestamp ``at`` (in microseconds)."""
    grouped = filter_complete(readings).groupBy(
        *SENSOR_KEYS, unix_micros("event_time").alias("at")
    )
    return grouped.agg(F.max("reading").alias("reading"))


def aggregate_by_instant(
    readings: DataFrame, *extra_keys: Column | str, **aggs: Column
) -> DataFrame:
    """Aggregate readings of both kinds per ``gudang_id`` and timestamp ``at``, collapsing duplicates into one row."""
    grouped = filter_with_warehouse_and_time(readings).groupBy(
        "gudang_id", unix_micros("event_time").alias("at"), *extra_keys
    )
    return grouped.agg(*[agg.alias(name) for name, agg in aggs.items()])


def arrival_bound(
    df: DataFrame, agg_fn: Callable[[Column], Column], settings: Settings
) -> Column:
    """Return ``agg_fn`` of the arrival times in ``df`` for the row's kind, in microseconds; null if it has no rows.

    Both bounds are computed eagerly and embedded in the plan as literals.
    """
    bounds = dict(
        df.groupBy("kind").agg(agg_fn(unix_micros("kafka_timestamp"))).collect()
    )
    return by_kind(settings, lambda sensor: lit(bounds.get(sensor.kind)).cast("bigint"))
