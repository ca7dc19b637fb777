"""Temperature trend alerts and resampling."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import HOUR, MINUTE, floor_to_multiple, to_micros
from depotwatch.functions.folds import max_agg, total
from depotwatch.operators.nearby import with_trailing_min
from depotwatch.operators.readings import filter_in_range, points
from depotwatch.operators.series import time_series
from depotwatch.sources.tables import read_sensor_history


def rolling_mean_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    span: timedelta = HOUR,
    min_readings: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Alert when a warehouse's rolling mean temperature over the trailing ``span`` exceeds the limit.

    Each reading is added to a running sum at its event time and subtracted one ``span`` later, so the cost
    does not depend on the number of readings per window.
    """
    sign = col("sign")
    deltas = (
        _read_valid_temperatures(spark, data_dir, settings)
        .withColumn("sign", explode(lit([1, -1])))
        .withColumn(
            "at",
            unix_micros("event_time") + when(sign < 0, to_micros(span)).otherwise(0),
        )
    )
    windows = time_series(settings, "gudang_id").running(
        deltas,
        {"readings": total(sign), "degrees": total(sign * col("reading"))},
        own={"measured": max_agg(sign > 0)},
    )
    mean_exceeds_limit = col("degrees") > settings.temperature.limit * col("readings")
    return windows.filter(
        col("measured") & (col("readings") >= min_readings) & mean_exceeds_limit
    ).select(
        "gudang_id",
        timestamp_micros("at").alias("event_time"),
        "readings",
        (col("degrees") / col("readings")).alias("mean_suhu"),
    )


def rapid_rise_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    rise: int = 5,
    span: timedelta = 5 * MINUTE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Detect cooling failures early: alert on increases of at least ``rise`` degrees within ``span``, even below the limit."""
    lowest_then_latest = struct("reading", (-col("at")).alias("recency"))
    temperatures = points(_read_valid_temperatures(spark, data_dir, settings))
    with_baseline = with_trailing_min(
        temperatures, ["gudang_id"], span, "base", lowest_then_latest, settings.stretch
    )
    return with_baseline.select(
        "gudang_id",
        timestamp_micros("at").alias("event_time"),
        col("reading").alias("suhu"),
        col("base.reading").alias("base_suhu"),
        timestamp_micros(-col("base.recency")).alias("base_time"),
        (col("reading") - col("base.reading")).alias("rise"),
    ).filter(col("rise") >= rise)


def resample_temperature(
    spark: SparkSession,
    data_dir: str,
    *,
    step: timedelta = 10 * MINUTE,
    max_gap: timedelta = HOUR,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resample temperatures to a regular grid, linearly interpolating gaps up to ``max_gap`` and skipping longer ones."""
    temperatures = points(_read_valid_temperatures(spark, data_dir, settings)).drop(
        "kind"
    )
    at = col("at")
    grid = col("grid")
    step_micros = to_micros(step)
    prev_at = col("previous.at")
    prev_reading = col("previous.reading")
    # Each point emits the grid times in (prev_at, at]. After a gap over max_gap, it can emit only its own timestamp.
    lower_bound = when(at - prev_at <= to_micros(max_gap), prev_at).otherwise(at - 1)
    grid_start = floor_to_multiple(lower_bound, step_micros) + step_micros
    grid_end = floor_to_multiple(at, step_micros)
    segments = (
        time_series(settings, "gudang_id")
        .with_previous(temperatures)
        .filter(grid_start <= grid_end)
    )
    interpolated = prev_reading + (col("reading") - prev_reading) * (
        (grid - prev_at) / (at - prev_at)
    )
    return segments.withColumn(
        "grid", explode(sequence(grid_start, grid_end, lit(step_micros)))
    ).select(
        "gudang_id",
        timestamp_micros(grid).alias("grid_time"),
        when(grid == at, col("reading")).otherwise(interpolated).alias("suhu"),
        (grid != at).alias("interpolated"),
    )


def _read_valid_temperatures(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return filter_in_range(
        read_sensor_history(spark, data_dir, settings.temperature), settings.temperature
    )
