"""Analysis of arrival delays, watermarks and late data.

The event-time *frontier* (the ``front`` column) is the maximum event time seen on the slower of the two topics.
The watermark of the combined status is the frontier minus the watermark delay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
)
from depotwatch.functions.folds import to_merge_aggs, agg_exprs, max_agg
from depotwatch.functions.status import exceeds_limit, is_kind
from depotwatch.operators.medians import lower_median_in_bins, value_counts
from depotwatch.operators.readings import filter_with_warehouse_and_time
from depotwatch.operators.series import time_series
from depotwatch.sources.sizing import sized_to_history
from depotwatch.sources.tables import read_history, read_topic_readings
from depotwatch.storage.tables import materialize

CANDIDATE_DELAY_SECONDS = (0, 5, 10, 30, 60, 600, 3600)
PERCENTILE_ACCURACY = 10_000


def watermark_progress(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each topic's event-time progress per minute, and which topic holds back the combined status watermark."""
    readings = filter_with_warehouse_and_time(
        read_topic_readings(spark, data_dir, settings)
    )
    frontiers = _event_time_frontiers(
        readings, floor_time("kafka_timestamp", MINUTE), settings, inclusive=True
    )
    temperature_max = col("temperature_max")
    humidity_max = col("humidity_max")
    slower_topic = (
        when(
            temperature_max.isNull() | (temperature_max < humidity_max),
            settings.temperature.kind,
        )
        .when(
            humidity_max.isNull() | (humidity_max < temperature_max),
            settings.humidity.kind,
        )
        .otherwise("none")
    )
    return frontiers.select(
        timestamp_micros("at").alias("minute_start"),
        temperature_max,
        humidity_max,
        shift_time("front", -settings.watermark_delay).alias("watermark"),
        slower_topic.alias("slower"),
    )


def with_lag(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``behind_micros``: each reading's lag behind the frontier of all strictly earlier arrivals."""
    readings = materialize(filter_with_warehouse_and_time(readings).drop("payload"))
    frontiers = _event_time_frontiers(
        readings, col("kafka_timestamp"), settings, inclusive=False
    ).select("at", "front")
    joined = readings.withColumn("at", unix_micros("kafka_timestamp")).join(
        frontiers, "at"
    )
    return joined.select(
        *readings.columns, micros_between("event_time", "front").alias("behind_micros")
    )


def late_readings(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the readings that arrived behind the watermark, and so may be missing from the combined status."""
    readings = with_lag(read_topic_readings(spark, data_dir, settings), settings)
    return readings.filter(
        col("behind_micros") > to_micros(settings.watermark_delay)
    ).select(
        "kind",
        "kafka_partition",
        "kafka_offset",
        "gudang_id",
        "reading",
        "event_time",
        "behind_micros",
    )


def watermark_delay_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    delay_seconds: Sequence[int] = CANDIDATE_DELAY_SECONDS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the readings that each candidate watermark delay would treat as late, and how many exceed the limit."""
    kind_flags = {
        f"kind_{i}": is_kind(sensor) for i, sensor in enumerate(settings.sensors)
    }
    readings = read_topic_readings(spark, data_dir, settings).withColumns(
        {**kind_flags, "high": exceeds_limit(settings)}
    )
    candidates = []
    for sensor, kind_flag in zip(settings.sensors, kind_flags, strict=True):
        kind = lit(sensor.kind).alias("kind")
        for seconds in delay_seconds:
            is_late = f"{kind_flag} and behind_micros > {to_micros(seconds * SECOND)}"
            conditions = {
                "messages": kind_flag,
                "late": is_late,
                "late_high": f"{is_late} and high",
            }
            aggs = [
                expr(f"count_if({condition}) as {name}")
                for name, condition in conditions.items()
            ]
            candidates.append(struct(kind, expr(f"{seconds} as delay_seconds"), *aggs))
    return (
        with_lag(readings, settings)
        .agg(array(*candidates).alias("candidates"))
        .select(inline("candidates"))
    )


def approx_delay_percentiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate hourly percentiles of the delay from event time to arrival, which limits alert freshness."""
    delay = micros_between("event_time", "kafka_timestamp")
    readings = read_topic_readings(spark, data_dir, settings).filter(
        col("event_time").isNotNull()
    )
    hourly_stats = readings.groupBy(
        "kind", floor_time("kafka_timestamp", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("messages"),
        percentile_approx(delay, [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias(
            "percentiles"
        ),
        F.max(delay).alias("max_micros"),
    )
    percentiles = [
        col("percentiles")[i].alias(f"p{percent}_micros")
        for i, percent in enumerate((50, 95, 99))
    ]
    return hourly_stats.select(
        "kind", "hour_start", "messages", *percentiles, "max_micros"
    )


@sized_to_history
def clock_offsets(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag warehouses whose median delay indicates clock skew or network latency beyond the watermark delay."""
    tolerance = to_micros(settings.watermark_delay)
    delay = col("delay")
    readings = filter_with_warehouse_and_time(read_history(spark, data_dir, settings))
    delay_counts = value_counts(
        readings,
        "gudang_id",
        micros_between("event_time", "kafka_timestamp").alias("delay"),
    )
    delay_stats = delay_counts.groupBy("gudang_id").agg(
        F.sum("copies").alias("readings"),
        F.sum(when(delay < -tolerance, col("copies")).otherwise(0)).alias("ahead"),
        F.sum(when(delay > tolerance, col("copies")).otherwise(0)).alias("behind"),
    )
    medians = lower_median_in_bins(
        delay_counts, ["gudang_id"], "delay", bin_width=to_micros(SECOND)
    )
    clock_status = (
        when(delay < -tolerance, "ahead")
        .when(delay > tolerance, "behind")
        .otherwise("ok")
    )
    return delay_stats.join(medians, "gudang_id").select(
        "gudang_id",
        "readings",
        delay.alias("median_delay_micros"),
        "ahead",
        "behind",
        clock_status.alias("verdict"),
    )


def _event_time_frontiers(
    readings: DataFrame, arrival: Column, settings: Settings, inclusive: bool
) -> DataFrame:
    """Return each topic's running max event time per ``arrival`` (as ``at``), and ``front`` once both are known."""
    max_aggs = {
        "temperature_max": max_agg(
            when(is_kind(settings.temperature), col("event_time"))
        ),
        "humidity_max": max_agg(when(is_kind(settings.humidity), col("event_time"))),
    }
    arrivals = readings.groupBy(unix_micros(arrival).alias("at")).agg(
        *agg_exprs(max_aggs)
    )
    running_max = time_series(settings).running(
        arrivals, to_merge_aggs(max_aggs), inclusive=inclusive
    )
    both_known = col("temperature_max").isNotNull() & col("humidity_max").isNotNull()
    return running_max.withColumn("front", when(both_known, least(*max_aggs)))
