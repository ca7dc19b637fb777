"""Threshold checks and combined status classification."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from depotwatch.config import Sensor, Settings, StatusLabels


def is_kind(sensor: Sensor) -> Column:
    """Check whether the row's ``kind`` matches ``sensor``."""
    return col("kind") == sensor.kind


def by_kind(
    settings: Settings, value_fn: Callable[[Sensor], Column | int | str]
) -> Column:
    """Return ``value_fn(sensor)`` for the sensor matching the row's ``kind``, or null for an unknown kind."""
    temperature, humidity = settings.sensors
    return when(is_kind(temperature), value_fn(temperature)).when(
        is_kind(humidity), value_fn(humidity)
    )


def is_alert(sensor: Sensor) -> Column:
    """Check whether the row is a reading from ``sensor`` that is strictly above its threshold."""
    return is_kind(sensor) & (col("reading") > sensor.limit)


def exceeds_limit(settings: Settings) -> Column:
    """Check whether ``reading`` exceeds the threshold for its sensor type."""
    return is_alert(settings.temperature) | is_alert(settings.humidity)


def in_range(settings: Settings) -> Column:
    """Check whether ``reading`` is within its sensor's measurement range. Values outside it are sensor glitches."""
    return by_kind(settings, lambda sensor: col("reading").between(*sensor.valid_range))


def classify_status(settings: Settings) -> Column:
    """Derive ``status`` from ``suhu`` and ``kelembaban``. A null reading never exceeds its threshold."""
    high_temperature = col("suhu") > settings.temperature.limit
    high_humidity = col("kelembaban") > settings.humidity.limit
    return status_from_flags(high_temperature, high_humidity, settings.labels)


def status_from_flags(
    high_temperature: Column, high_humidity: Column, labels: StatusLabels
) -> Column:
    """Map the two threshold flags to a ``status`` label, treating null as false."""
    high_temperature_status = when(high_humidity, labels.critical).otherwise(
        labels.temperature_only
    )
    normal_temperature_status = when(high_humidity, labels.humidity_only).otherwise(
        labels.safe
    )
    return (
        when(high_temperature, high_temperature_status)
        .otherwise(normal_temperature_status)
        .alias("status")
    )
