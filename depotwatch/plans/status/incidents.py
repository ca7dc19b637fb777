"""Aggregation of statuses into periods, incidents and rankings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
)

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import MINUTE, floor_time, utc_date
from depotwatch.functions.folds import max_agg, total
from depotwatch.functions.status import exceeds_limit, is_kind, status_from_flags
from depotwatch.operators.nearby import pairing_window
from depotwatch.operators.readings import filter_complete, aggregate_by_instant
from depotwatch.operators.series import time_series
from depotwatch.operators.sessions import sessionize
from depotwatch.sources.sizing import sized_to_history
from depotwatch.sources.tables import read_history


def summarize_critical_pairs(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize critical pairs as ``gudang_id, event_time, pairs, suhu, kelembaban`` without materializing them.

    ``event_time`` always comes from a high-temperature reading with a high-humidity match. Each such timestamp
    yields a row with its number of ``pairs`` and its maximum ``suhu``. The maximum ``kelembaban`` of a timestamp
    with high-temperature matches is reported at the time of one of those matches, which all lie within twice
    the tolerance of each other.
    """
    temperature, humidity = (
        when(is_kind(sensor), col("reading")) for sensor in settings.sensors
    )
    alert_stats = aggregate_by_instant(
        readings.filter(exceeds_limit(settings)),
        hot=count(temperature),
        suhu=F.max(temperature),
        damp=count(humidity),
        kelembaban=F.max(humidity),
    )
    window = pairing_window(settings)
    windowed = window.measure(
        alert_stats,
        damp_partners=window.total("damp"),
        hot_partner=window.latest(col("suhu"), ahead=settings.tolerance),
    )
    event_micros = when(col("hot") > 0, col("at")).otherwise(col("hot_partner.at"))
    return windowed.filter("damp_partners > 0 and hot_partner is not null").select(
        "gudang_id",
        timestamp_micros(event_micros).alias("event_time"),
        (col("hot") * col("damp_partners")).alias("pairs"),
        "suhu",
        "kelembaban",
    )


def critical_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    gap: timedelta = 30 * MINUTE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sessionize each warehouse's critical pairs by inactivity ``gap`` into incidents with start, end and peak values."""
    if gap < 2 * settings.tolerance:
        raise ValueError(
            "gap must be at least twice the tolerance, so that a reading belongs to one incident"
        )
    aggs = {
        "pairs": total("pairs"),
        "peak_suhu": max_agg("suhu"),
        "peak_kelembaban": max_agg("kelembaban"),
    }
    return sessionize(
        summarize_critical_pairs(read_history(spark, data_dir, settings), settings),
        ["gudang_id"],
        gap,
        aggs,
    )


def daily_worst_warehouses(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank each day's top warehouses by number of critical minutes, to prioritize maintenance."""
    pair_summary = summarize_critical_pairs(
        read_history(spark, data_dir, settings), settings
    ).filter("pairs > 0")
    minute_peaks = pair_summary.groupBy(
        "gudang_id", floor_time("event_time", MINUTE).alias("minute")
    ).agg(F.max("suhu").alias("suhu"))
    daily_stats = minute_peaks.groupBy(
        utc_date("minute").alias("event_day"), "gudang_id"
    ).agg(count("*").alias("critical_minutes"), F.max("suhu").alias("peak_suhu"))
    rank_window = Window.partitionBy("event_day").orderBy(
        desc("critical_minutes"), desc("peak_suhu"), "gudang_id"
    )
    ranked = daily_stats.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places
    )
    return ranked.select(
        "event_day", "place", "gudang_id", "critical_minutes", "peak_suhu"
    )


@sized_to_history
def status_timeline(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Collapse both sensors' readings into contiguous status intervals per warehouse, for point-in-time lookups.

    The status at any time comes from the latest reading of each kind, regardless of its age.
    """
    readings = filter_complete(read_history(spark, data_dir, settings)).withColumn(
        "at", unix_micros("event_time")
    )
    # The max encoded value is the latest reading, with ties going to a high one. Odd values mark high readings.
    encoded_reading = 2 * col("at") + exceeds_limit(settings).cast("int")
    latest_aggs = {
        "hot": max_agg(when(is_kind(settings.temperature), encoded_reading)),
        "damp": max_agg(when(is_kind(settings.humidity), encoded_reading)),
    }
    series = time_series(settings, "gudang_id")
    is_temperature_high, is_humidity_high = (
        pmod(name, lit(2)) == 1 for name in latest_aggs
    )
    statuses = series.running(readings, latest_aggs).select(
        "gudang_id",
        "at",
        status_from_flags(is_temperature_high, is_humidity_high, settings.labels),
    )
    return series.runs(statuses, same="status").select(
        "gudang_id",
        timestamp_micros("first").alias("valid_from"),
        timestamp_micros("following").alias("valid_to"),
        "status",
    )
