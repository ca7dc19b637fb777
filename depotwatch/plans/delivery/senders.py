"""Sender diagnostics: message load and corrected readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, broadcast, col, struct, when

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import MINUTE, floor_time
from depotwatch.functions.status import by_kind
from depotwatch.operators.readings import (
    SENSOR_KEYS,
    filter_complete,
    filter_with_warehouse_and_time,
)
from depotwatch.operators.rows import union_all
from depotwatch.sources.tables import read_history, read_topic_readings


def sender_load(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each sensor's topic share and peak messages per minute, to find hot keys to salt in the streaming join.

    A micro-batch spans only seconds, so time bucketing cannot distribute a sender with a large ``topic_share``.
    Add such senders to their sensor's ``busy_warehouses``.
    """
    readings = filter_with_warehouse_and_time(
        read_topic_readings(spark, data_dir, settings)
    )
    per_minute = readings.groupBy(
        *SENSOR_KEYS, floor_time("event_time", MINUTE)
    ).count()
    senders = per_minute.groupBy(*SENSOR_KEYS).agg(
        F.sum("count").alias("messages"), F.max("count").alias("peak_per_minute")
    )
    topic_totals = per_minute.groupBy("kind").agg(F.sum("count").alias("total"))
    # Broadcast the totals, which have only one row per kind.
    shares = senders.join(broadcast(topic_totals), "kind").withColumn(
        "topic_share", col("messages") / col("total")
    )
    return shares.drop("total")


def corrected_readings(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the readings that were resent with a different value, and how the correction affects alerting.

    ``effect`` is ``false_alarm`` if only the first value exceeded the limit, ``missed_alert`` if only the last did,
    and otherwise ``none``. Ties on arrival time resolve to the highest value.
    """
    readings = filter_complete(
        union_all(
            [
                read_history(spark, data_dir, settings),
                read_topic_readings(spark, data_dir, settings),
            ]
        )
    )
    versions = readings.groupBy(*SENSOR_KEYS, "event_time").agg(
        F.min(struct("kafka_timestamp", bitwise_not("reading"), "reading")).alias(
            "first"
        ),
        F.max(struct("kafka_timestamp", "reading")).alias("last"),
    )
    first = col("first.reading")
    last = col("last.reading")
    limit = by_kind(settings, lambda sensor: sensor.limit)
    effect = when((first > limit) == (last > limit), "none").when(
        last > limit, "missed_alert"
    )
    return versions.filter(first != last).select(
        *SENSOR_KEYS,
        "event_time",
        first.alias("first_reading"),
        last.alias("reading"),
        col("last.kafka_timestamp").alias("corrected_at"),
        effect.otherwise("false_alarm").alias("effect"),
    )
