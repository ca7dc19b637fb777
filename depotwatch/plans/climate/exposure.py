"""Duration and severity of threshold excursions per warehouse."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    ln,
    sequence,
    timestamp_micros,
    when,
)

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_to_multiple,
    floor_time,
    to_micros,
    utc_date,
    week_start,
)
from depotwatch.functions.folds import max_agg, count_if_agg
from depotwatch.functions.status import exceeds_limit
from depotwatch.operators.readings import SENSOR_KEYS, filter_in_range, points
from depotwatch.operators.series import time_series
from depotwatch.sources.sizing import sized_to_history
from depotwatch.sources.tables import read_history, read_sensor_history

ZERO_CELSIUS_IN_KELVIN = 273.15
# The customary activation energy of 83.144 kJ/mol, divided by the gas constant.
ACTIVATION_IN_KELVIN = 10_000


@sized_to_history
def excursion_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    max_gap: timedelta = 30 * MINUTE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each run of consecutive readings above a threshold, with its peak and recovery time.

    A gap longer than ``max_gap`` ends the episode with a null recovery time.
    """
    flagged = points(read_history(spark, data_dir, settings)).withColumn(
        "high", exceeds_limit(settings)
    )
    aggs = {"points": count_if_agg(), "peak": max_agg("reading")}
    runs = time_series(settings, *SENSOR_KEYS).runs(
        flagged, "high", aggs, max_gap=to_micros(max_gap), only=col("high")
    )
    recovered_at = when(
        col("following") - col("last") <= to_micros(max_gap),
        timestamp_micros("following"),
    )
    return runs.select(
        *SENSOR_KEYS,
        timestamp_micros("first").alias("started_at"),
        timestamp_micros("last").alias("ended_at"),
        "points",
        "peak",
        recovered_at.alias("recovered_at"),
    )


def time_above_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    max_hold: timedelta = 30 * MINUTE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the time above the temperature limit and the time-weighted excess per warehouse and day.

    Each reading is carried forward until the next one, for at most ``max_hold``.
    """
    series = time_series(settings, *SENSOR_KEYS)
    intervals = series.with_next(
        points(read_sensor_history(spark, data_dir, settings.temperature))
    ).withColumn("until", least("next.at", col("at") + to_micros(max_hold)))
    day = to_micros(DAY)
    day_starts = sequence(
        floor_to_multiple("at", day), floor_to_multiple(col("until") - 1, day), lit(day)
    )
    duration = least("until", col("midnight") + day) - greatest("at", "midnight")
    excess = greatest(
        col("reading").cast("double") - settings.temperature.limit, lit(0)
    )
    return (
        intervals.withColumn("midnight", explode(day_starts))
        .groupBy("gudang_id", utc_date(timestamp_micros("midnight")).alias("event_day"))
        .agg(
            (F.sum(duration) / to_micros(SECOND)).alias("covered_seconds"),
            (F.sum(when(excess > 0, duration).otherwise(0)) / to_micros(SECOND)).alias(
                "high_seconds"
            ),
            (F.sum(excess * duration) / to_micros(SECOND)).alias("degree_seconds"),
        )
    )


def mean_kinetic_temperature(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each warehouse's weekly mean kinetic temperature, the standard heat stress metric for medicine and food.

    Hourly means are used so that bursts of readings do not dominate the result.
    """
    readings = filter_in_range(
        read_sensor_history(spark, data_dir, settings.temperature), settings.temperature
    )
    hour = floor_time("event_time", HOUR).alias("hour")
    hourly_means = readings.groupBy("gudang_id", hour).agg(avg("reading").alias("mean"))
    reaction_rate = exp(-ACTIVATION_IN_KELVIN / (col("mean") + ZERO_CELSIUS_IN_KELVIN))
    return hourly_means.groupBy(
        "gudang_id", utc_date(week_start("hour")).alias("week_start")
    ).agg(
        count("*").alias("hours"),
        avg("mean").alias("mean_suhu"),
        (-ACTIVATION_IN_KELVIN / ln(avg(reaction_rate)) - ZERO_CELSIUS_IN_KELVIN).alias(
            "kinetic_suhu"
        ),
    )
