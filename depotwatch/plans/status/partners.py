"""Per-reading pairing results: unmatched readings and nearest matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, timestamp_micros, when

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.status import exceeds_limit, is_kind, classify_status
from depotwatch.operators.nearby import pairing_window
from depotwatch.operators.readings import filter_complete, aggregate_by_instant
from depotwatch.operators.rows import repeat_rows
from depotwatch.sources.tables import read_history


def unpaired_readings(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the readings excluded from the combined status, with the reason: no warehouse, no event time or no match."""
    readings = read_history(spark, data_dir, settings).select(
        "kind", "gudang_id", "reading", "event_time"
    )
    counts = aggregate_by_instant(readings, "kind", "reading", copies=count("*"))
    window = pairing_window(settings)
    windowed = window.measure(
        counts.withColumn("is_temperature", is_kind(settings.temperature)),
        temperatures=window.total("int(is_temperature)"),
        humidities=window.total("int(not is_temperature)"),
    )
    unmatched_counts = windowed.filter("temperatures = 0 or humidities = 0").withColumn(
        "event_time", timestamp_micros("at")
    )
    unpaired = repeat_rows(
        unmatched_counts.select(*readings.columns, "copies"), "copies"
    ).union(readings.filter("gudang_id is null or event_time is null"))
    reason = (
        when(col("gudang_id").isNull(), "no_warehouse")
        .when(col("event_time").isNull(), "no_time")
        .otherwise("no_partner")
    )
    return unpaired.withColumns(
        {"is_high": coalesce(exceeds_limit(settings), lit(False)), "reason": reason}
    )


def nearest_humidity(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each temperature reading once, using the humidity reading nearest in time instead of all matches.

    Ties go to the earlier time, then to the higher humidity.
    """
    temperature, humidity = (
        when(is_kind(sensor), col("reading")) for sensor in settings.sensors
    )
    readings = filter_complete(read_history(spark, data_dir, settings))
    aggregated = aggregate_by_instant(
        readings,
        temperature.alias("suhu"),
        copies=count(temperature),
        wettest=F.max(humidity),
    )
    window = pairing_window(settings)
    windowed = window.measure(
        aggregated,
        before=window.latest(col("wettest")),
        after=window.soonest(col("wettest")),
    )
    is_next_closer = col("after.at") - col("at") < col("at") - col("before.at")
    nearest_match = when(
        col("before").isNull() | is_next_closer, col("after")
    ).otherwise(col("before"))
    matched = windowed.select(
        "gudang_id",
        "suhu",
        timestamp_micros("at").alias("event_time"),
        nearest_match["value"].alias("kelembaban"),
        timestamp_micros(nearest_match["at"]).alias("humidity_time"),
        "copies",
    )
    return repeat_rows(matched, "copies").select("*", classify_status(settings))
