"""Live tables updated on every micro-batch."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    struct,
    unix_micros,
    when,
)

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import HOUR, MINUTE, SECOND, to_micros
from depotwatch.functions.folds import max_agg
from depotwatch.functions.status import exceeds_limit, is_kind, status_from_flags
from depotwatch.operators.readings import (
    SENSOR_KEYS,
    drop_future_dated,
    filter_complete,
)
from depotwatch.operators.rows import union_all
from depotwatch.sources.tables import read_table
from depotwatch.sources.topics import TopicSource
from depotwatch.storage.tables import MergeTable, Table
from depotwatch.streaming.job import Feed, Source, create_stream_job
from depotwatch.streaming.sinks import batch_label, start_running_totals

SILENT_SCHEMA = (
    "gudang_id string, kind string, last_heard timestamp, silent_seconds bigint"
)
COUNTER_SCHEMA = (
    "kind string, gudang_id string, estimated_alerts bigint, kind_alerts bigint"
)


def stream_current_status_upsert(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    max_clock_lead: timedelta = MINUTE,
    live: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain a live table with each warehouse's latest temperature, humidity and status.

    Readings are ordered by event time, so a late reading never overwrites a newer one. Readings dated more than
    ``max_clock_lead`` after their arrival are dropped; otherwise clock skew could block all later updates to the row.
    """
    timestamped_reading = struct("event_time", "reading")
    latest_aggs = {
        "temperature": max_agg(
            when(is_kind(settings.temperature), timestamped_reading)
        ),
        "humidity": max_agg(when(is_kind(settings.humidity), timestamped_reading)),
    }
    temperature = col("temperature.reading")
    humidity = col("humidity.reading")
    output_cols = [
        temperature.alias("suhu"),
        col("temperature.event_time").alias("suhu_time"),
        humidity.alias("kelembaban"),
        col("humidity.event_time").alias("kelembaban_time"),
        status_from_flags(
            temperature > settings.temperature.limit,
            humidity > settings.humidity.limit,
            settings.labels,
        ),
    ]
    with create_stream_job(
        spark, "current-status", source, out_dir, settings, live
    ) as job:
        feed = Feed(
            "current_status",
            drop_future_dated(filter_complete(job.readings()), max_clock_lead),
            settings.status_trigger,
        )
        status_table = start_running_totals(
            job,
            feed,
            ["gudang_id"],
            latest_aggs,
            finish=lambda df: df.select("gudang_id", *output_cols),
        )
        job.wait()
    return status_table.read()


def stream_silent_sensors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    silence_timeout: timedelta = HOUR,
    topics: TopicSource | None = None,
    live: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain a live table of expected sensors that are not reporting, since a failed sensor raises no alerts.

    Silence is measured against the latest arrival time on either topic, never against the wall clock.
    """
    job = create_stream_job(
        spark, "silent-sensors", topics or data_dir, out_dir, settings, live
    )
    silent_table = Table(job.folder / "silent_sensors", SILENT_SCHEMA, "kind")
    kinds = lit([sensor.kind for sensor in settings.sensors])
    kind_partitions = spark.range(1).select(explode(kinds).alias("kind"))

    def refresh_silent_sensors(last_seen: DataFrame) -> None:
        latest_arrival = last_seen.agg(F.max(unix_micros("last_heard"))).first()[0]
        silence = lit(latest_arrival).cast("bigint") - unix_micros("last_heard")
        expected = read_table(spark, data_dir, "warehouses").select(
            "gudang_id", explode(kinds).alias("kind")
        )
        silent_sensors = expected.join(last_seen, list(SENSOR_KEYS), "left").filter(
            silence.isNull() | (silence > to_micros(silence_timeout))
        )
        silent_seconds = floor(silence / to_micros(SECOND)).alias("silent_seconds")
        silent_table.replace_covered(
            silent_sensors.select("gudang_id", "kind", "last_heard", silent_seconds),
            kind_partitions,
        )

    with job:
        feed = Feed("last_heard", job.readings(), settings.status_trigger)
        last_seen_aggs = {"last_heard": max_agg("kafka_timestamp")}
        start_running_totals(
            job, feed, SENSOR_KEYS, last_seen_aggs, then=refresh_silent_sensors
        )
        job.wait()
    return silent_table.read()


def approx_noisy_warehouses(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    share: float = 0.001,
    live: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track the warehouses that cause a large share of all alerts (heavy hitters) in bounded space.

    The table is a Misra-Gries summary with 2 / ``share`` counters per sensor kind, so it never overestimates
    and underestimates by at most ``share`` / 2 of that kind's alerts. The result includes every warehouse
    with at least 1.5 * ``share`` of the alerts, and none with less than ``share``.
    """
    job = create_stream_job(spark, "noisy-warehouses", source, out_dir, settings, live)
    counters = MergeTable(job.folder / "counters", COUNTER_SCHEMA, "kind")
    capacity = math.ceil(2 / share)

    def merge_counters(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        grouped = union_all([stored, incoming]).groupBy(*SENSOR_KEYS)
        summed = grouped.agg(
            *[
                F.sum(name).alias(name)
                for name in ("estimated_alerts", "kind_alerts", "new")
            ]
        ).fillna(0)
        totals = summed.groupBy("kind").agg(
            (F.max("kind_alerts") + F.sum("new")).alias("kind_alerts")
        )
        updated_counts = summed.select(
            *SENSOR_KEYS, (col("estimated_alerts") + col("new")).alias("alerts")
        )
        top_counts = union_all(
            updated_counts.filter(is_kind(sensor))
            .orderBy(desc("alerts"), "gudang_id")
            .limit(capacity)
            for sensor in settings.sensors
        )
        # At capacity, decrement every counter by the minimum count, which is an upper bound on any evicted count.
        by_kind = Window.partitionBy("kind")
        decrement = when(
            count("*").over(by_kind) == capacity, F.min("alerts").over(by_kind)
        ).otherwise(0)
        return top_counts.withColumn(
            "estimated_alerts", col("alerts") - decrement
        ).join(totals, "kind")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counters.merge(
            batch.groupBy(*SENSOR_KEYS).agg(count("*").alias("new")),
            merge_counters,
            batch_label(batch_id),
        )

    with job:
        alerts = (
            job.readings()
            .filter(exceeds_limit(settings) & col("gudang_id").isNotNull())
            .select(*SENSOR_KEYS)
        )
        job.each_batch(Feed("counters", alerts, settings.status_trigger), process_batch)
        job.wait()
    return counters.read().filter(col("estimated_alerts") >= share * col("kind_alerts"))
