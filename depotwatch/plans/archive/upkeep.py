"""Jobs that archive the Kafka topics and reconcile the archive against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, unix_micros

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import MINUTE, floor_time
from depotwatch.operators.readings import arrival_bound
from depotwatch.operators.rows import union_all
from depotwatch.sources.tables import (
    read_history,
    table_location,
    read_topic_messages,
    read_topic_readings,
)
from depotwatch.streaming.job import Feed, Source, create_stream_job

_READING_COLUMNS = ("kind", "gudang_id", "reading", "kafka_timestamp", "event_time")


def stream_archive_readings(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    live: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Archive every message from both topics as a reading, exactly once, before Kafka retention expires.

    No cleaning is applied. Both history tables are written to ``out_dir``, which the history jobs can use as input.
    """
    with create_stream_job(spark, "archiving", source, out_dir, settings, live) as job:
        for sensor in settings.sensors:
            readings = (
                job.readings(sensor)
                .select(*_READING_COLUMNS[1:])
                .withColumnRenamed("reading", sensor.field)
            )
            feed = Feed(f"{sensor.kind}_history", readings, settings.upsert_trigger)
            job.append(feed, table_location(spark, job.folder.path, feed.name))
        job.wait()
    return read_history(spark, job.folder.path, settings)


def archive_reconciliation(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the archive against the topics per minute, over their overlapping arrival time range.

    Rows are compared on all columns, including duplicates. ``missing`` counts messages absent from the archive,
    and ``surplus`` counts archived rows absent from the topic, due to duplicate writes or broker data loss.
    """
    archived = read_history(spark, data_dir, settings)
    arrival = unix_micros("kafka_timestamp")
    topic_start = arrival_bound(
        read_topic_messages(spark, data_dir, settings), F.min, settings
    )
    in_overlap = arrival.between(topic_start, arrival_bound(archived, F.max, settings))
    combined = union_all(
        df.filter(in_overlap).select(
            *_READING_COLUMNS, lit(is_message).alias("is_message")
        )
        for df, is_message in (
            (read_topic_readings(spark, data_dir, settings), True),
            (archived, False),
        )
    )
    row_counts = combined.groupBy(*_READING_COLUMNS).agg(
        expr("count_if(is_message) as messages"),
        expr("count_if(not is_message) as archived"),
    )
    return row_counts.groupBy(
        "kind", floor_time("kafka_timestamp", MINUTE).alias("minute_start")
    ).agg(
        expr("sum(messages) as messages"),
        expr("sum(archived) as archived"),
        expr("sum(greatest(messages - archived, 0)) as missing"),
        expr("sum(greatest(archived - messages, 0)) as surplus"),
    )
