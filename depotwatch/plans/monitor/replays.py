"""Incremental replays of the stored topics that show how the monitor handles late data and restarts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import DAY, HOUR, floor_time
from depotwatch.operators.pairing import pair_readings
from depotwatch.operators.readings import filter_with_warehouse_and_time
from depotwatch.sources.folder import FolderTopics
from depotwatch.sources.tables import read_topic_messages, read_topic_readings
from depotwatch.storage.folders import Folder, resolve_job_folder
from depotwatch.storage.tables import Table
from depotwatch.streaming.health import with_reading_metrics, health_log
from depotwatch.streaming.job import Feed, StreamJob
from depotwatch.streaming.monitor import monitor_feeds, read_all, build_status_feed
from depotwatch.streaming.tuning import (
    SKIP_EMPTY_BATCHES_OPTIONS,
    session_options,
    slow_polling,
)

CUTOVER_TIME = datetime(2024, 3, 5, 12, tzinfo=UTC)

_FEED_COLUMNS = ("gudang_id", "suhu", "kelembaban", "event_time")
_log = logging.getLogger(__name__)


def stream_join_late_drop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_interval: timedelta = 6 * HOUR,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join both streams in arrival order, one batch per ``batch_interval``, so the watermark drops late readings.

    Returns the joined pairs. The number of dropped readings is logged and stored in the ``health`` table.
    """

    def build_pair_feeds(job: StreamJob) -> list[Feed]:
        column_renames = {"kafka_partition": "partition", "kafka_offset": "offset"}
        temperature, humidity = (
            job.readings(sensor).withColumnsRenamed(column_renames)
            for sensor in settings.sensors
        )
        pairs = pair_readings(
            temperature,
            humidity,
            job.join_settings,
            carry=list(column_renames.values()),
        )
        output_df = pairs.select(
            "t_partition", "t_offset", "h_partition", "h_offset", *_FEED_COLUMNS
        )
        return [Feed("pairs", output_df, stateful=True)]

    tables, health = _replay_by_arrival(
        resolve_job_folder(spark, out_dir, "late-drop"),
        data_dir,
        batch_interval,
        settings,
        build_pair_feeds,
    )
    _log.warning(
        "%s readings were dropped as late",
        health.agg(F.sum("late_readings")).first()[0] or 0,
    )
    return tables["pairs"].read()


def stream_progress_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_interval: timedelta = DAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the three feeds' health table: row count, rate, duration, watermark, state and late drops per batch.

    The stored topics are replayed in arrival order, one batch per ``batch_interval``.
    """
    return _replay_by_arrival(
        resolve_job_folder(spark, out_dir, "health"),
        data_dir,
        batch_interval,
        settings,
        monitor_feeds,
    )[1]


def sliced_status_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_interval: timedelta = DAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay a long topic history through the combined status feed with bounded state.

    Each batch covers one ``batch_interval`` of event time. No reading is late in that order, so the output
    matches a single-batch replay. Every run starts without a checkpoint.
    """
    folder = resolve_job_folder(spark, out_dir, "sliced-replay").fresh("start")
    topics = FolderTopics(folder / "topics")
    messages = filter_with_warehouse_and_time(
        read_topic_readings(spark, data_dir, settings)
    )
    # Each batch evicts the previous batch's state, so no empty batches are needed for eviction.
    with (
        session_options(spark, SKIP_EMPTY_BATCHES_OPTIONS),
        _create_replay_job(folder, topics, data_dir, settings) as job,
    ):
        [table] = _start_feeds_and_wait(
            job, [build_status_feed(job, *map(job.readings, settings.sensors))]
        ).values()
        for _ in topics.deliver_in_turn(
            messages, unix_micros(floor_time("event_time", batch_interval))
        ):
            job.catch_up()
    return table.read()


def monitor_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stop_at: datetime = CUTOVER_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stop the three feeds at the event time ``stop_at`` and resume them from their checkpoints.

    No rows are lost or duplicated, and unmatched readings in the join state survive the restart. ``run_no``
    identifies which of the two runs wrote a row.
    """
    folder = resolve_job_folder(spark, out_dir, "resume")
    messages = read_topic_readings(spark, data_dir, settings)
    message_run_no = when(col("event_time") >= stop_at, 2).otherwise(1)
    for run_no in (1, 2):
        topics = FolderTopics(folder / "topics")
        topics.deliver(messages.filter(message_run_no == run_no), f"run{run_no}")
        with StreamJob(folder, topics, settings) as job:
            feeds = [
                replace(feed, rows=feed.rows.withColumn("run_no", lit(run_no)))
                for feed in monitor_feeds(job)
            ]
            tables = {feed.name: job.append(feed) for feed in feeds}
            job.wait()
    return read_all(tables, "feed").select("feed", "run_no", *_FEED_COLUMNS)


def monitor_fresh_start(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start_at: datetime = CUTOVER_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Start the three feeds without a checkpoint, processing only messages that arrive from ``start_at`` onward.

    Earlier messages are already in the topics, but the feeds start from the latest offsets and skip them.
    """
    folder = resolve_job_folder(spark, out_dir, "fresh-start").fresh("start")
    messages = read_topic_messages(spark, data_dir, settings)
    is_backlog = col("kafka_timestamp") < start_at
    topics = FolderTopics(folder / "topics", "latest")
    topics.deliver(messages.filter(is_backlog), "backlog")
    with _create_replay_job(folder, topics, data_dir, settings) as job:
        tables = _start_feeds_and_wait(job, monitor_feeds(job))
        topics.deliver(messages.filter(~is_backlog), "news")
        job.catch_up()
    return read_all(tables, "feed").select("feed", *_FEED_COLUMNS)


def _replay_by_arrival(
    folder: Folder,
    data_dir: str,
    batch_interval: timedelta,
    settings: Settings,
    build_feeds: Callable[[StreamJob], list[Feed]],
) -> tuple[dict[str, Table], DataFrame]:
    """Replay one batch per non-empty arrival-time interval and return the feed tables and the health table."""
    spark = folder.spark
    topics = FolderTopics(folder / "topics")
    batch_key = unix_micros(floor_time("kafka_timestamp", batch_interval))
    # The next batch follows immediately and evicts old state, so no empty batches are needed for eviction.
    with (
        session_options(spark, SKIP_EMPTY_BATCHES_OPTIONS),
        slow_polling(spark),
        _create_replay_job(
            folder, topics, data_dir, with_reading_metrics(settings)
        ) as job,
        health_log(job) as health,
    ):
        tables = _start_feeds_and_wait(job, build_feeds(job))
        for _ in topics.deliver_in_turn(
            read_topic_messages(spark, data_dir, settings), batch_key
        ):
            job.catch_up()
            health.poll()
    return tables, health.table.read()


def _create_replay_job(
    folder: Folder, topics: FolderTopics, data_dir: str, settings: Settings
) -> StreamJob:
    """Create a job that runs continuously, unless it could read a partial delivery, as on an object store.

    Live salting is disabled because each batch spans many time buckets, which already distributes hot keys.
    """
    return StreamJob(
        folder,
        topics,
        replace(settings, live_salts=1),
        live=folder.moves_atomically(),
        backlog=data_dir,
    )


def _start_feeds_and_wait(job: StreamJob, feeds: list[Feed]) -> dict[str, Table]:
    """Start the feeds with no trigger interval and return their tables once the feeds are ready for input."""
    tables = {feed.name: job.append(replace(feed, every=None)) for feed in feeds}
    if not job.live:
        job.wait()
    return tables
