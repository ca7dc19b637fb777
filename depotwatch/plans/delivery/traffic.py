"""Message loss and throughput on the Kafka topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    timestamp_micros,
    unix_micros,
)

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    format_utc_timestamp,
    floor_time,
    to_micros,
    shift_time,
)
from depotwatch.functions.folds import count_if_agg, total
from depotwatch.functions.status import by_kind, exceeds_limit
from depotwatch.functions.text import concat_text
from depotwatch.operators.series import BucketedSeries
from depotwatch.sources.tables import read_topic_messages, read_topic_readings

OFFSETS_PER_BUCKET = 1 << 16


def offset_gaps(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the missing offset ranges in each partition, exposing message loss that the monitor silently ignores."""
    partition_keys = ("kind", "kafka_partition")
    messages = read_topic_messages(spark, data_dir, settings).select(
        *partition_keys, "kafka_offset", "kafka_timestamp"
    )
    with_previous = BucketedSeries(
        partition_keys, "kafka_offset", OFFSETS_PER_BUCKET
    ).with_previous(messages)
    prev_offset = col("previous.kafka_offset")
    offset = col("kafka_offset")
    return with_previous.filter(offset - 1 > prev_offset).select(
        *partition_keys,
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing"),
        col("previous.kafka_timestamp").alias("time_before"),
        col("kafka_timestamp").alias("time_after"),
    )


def partition_throughput(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each partition's hourly volume, peak messages per second and topic share, for capacity planning."""
    per_second = (
        read_topic_messages(spark, data_dir, settings)
        .groupBy(
            "kind",
            "kafka_partition",
            floor_time("kafka_timestamp", SECOND).alias("second"),
        )
        .agg(
            count("*").alias("messages"),
            F.sum(coalesce(length("payload"), lit(0))).alias("bytes"),
        )
    )
    per_hour = per_second.groupBy(
        "kind", "kafka_partition", floor_time("second", HOUR).alias("hour_start")
    ).agg(
        F.sum("messages").alias("messages"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("messages").alias("peak_per_second"),
    )
    topic_total = F.sum("messages").over(Window.partitionBy("kind", "hour_start"))
    return per_hour.withColumn("topic_share", col("messages") / topic_total)


def alert_batch_headers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconstruct the numbered report batches that the alert triggers would have emitted, excluding empty batches."""
    batch_end = by_kind(
        settings,
        lambda sensor: shift_time(
            floor_time("kafka_timestamp", sensor.trigger), sensor.trigger
        ),
    )
    alerts = read_topic_readings(spark, data_dir, settings).filter(
        exceeds_limit(settings)
    )
    batches = alerts.groupBy("kind", unix_micros(batch_end).alias("at")).agg(
        count("*").alias("alerts")
    )
    numbered = BucketedSeries(["kind"], "at", to_micros(DAY)).running(
        batches,
        {"batch_no": count_if_agg(col("alerts") > 0)},
        own={"alerts": total("alerts")},
    )
    batch_time = timestamp_micros("at")
    header = concat_text(
        by_kind(settings, lambda sensor: sensor.title),
        " - ",
        format_utc_timestamp(batch_time),
    )
    return numbered.select(
        "kind",
        batch_time.alias("batch_time"),
        "batch_no",
        "alerts",
        header.alias("header"),
    )
