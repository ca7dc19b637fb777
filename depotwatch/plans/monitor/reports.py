"""End-to-end monitor jobs that read both topics and write three streaming reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from depotwatch.config import DEFAULTS, SHORT_LABELS, Settings
from depotwatch.operators.reports import table_layouts, text_layouts
from depotwatch.sources.folder import FolderTopics
from depotwatch.sources.tables import read_topic_messages
from depotwatch.sources.topics import TopicSource
from depotwatch.storage.folders import resolve_job_folder
from depotwatch.storage.tables import Table
from depotwatch.streaming.health import with_reading_metrics, health_log
from depotwatch.streaming.job import Source, StreamJob, create_stream_job
from depotwatch.streaming.monitor import (
    PREVIEW_LINES,
    Echo,
    monitor_feeds,
    read_all,
    start_report,
)

TABLE_SETTINGS = replace(DEFAULTS, labels=SHORT_LABELS)


def monitor_text_reports(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    live: bool = False,
    echo: Echo | None = None,
    echo_lines: int = PREVIEW_LINES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report temperature alerts, humidity alerts and the combined status as text, resuming from the last checkpoint.

    Each report has its own table and checkpoint in ``out_dir`` and, when ``live``, its own trigger.
    If any of the three queries fails, all are stopped and the error is raised.
    """
    with create_stream_job(
        spark, "text-reports", source, out_dir, settings, live
    ) as job:
        reports = _start_text_reports(job, echo, echo_lines)
        job.wait()
    return read_all(reports, "report").select("report", "line_no", "line")


def monitor_table_reports(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    live: bool = False,
    echo: Echo | None = None,
    echo_lines: int = PREVIEW_LINES,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Report the three feeds as fixed-width tables as soon as data arrives, with the short critical label.

    Each run writes its checkpoints and tables to a new folder in ``out_dir``, so it never resumes.
    """
    run_folder = resolve_job_folder(spark, out_dir, "table-reports").fresh("start")
    layouts = table_layouts(settings)
    with StreamJob(run_folder, source, settings, live) as job:
        feeds = [replace(feed, every=None) for feed in monitor_feeds(job)]
        reports = {
            feed.name: start_report(job, feed, layouts[feed.name], echo, echo_lines)
            for feed in feeds
        }
        job.wait()
    return read_all(reports, "report").select("report", "line")


def monitor_live_broker(
    spark: SparkSession,
    data_dir: str | None = None,
    out_dir: str | None = None,
    *,
    topics: TopicSource | None = None,
    echo: Echo | None = None,
    echo_lines: int = PREVIEW_LINES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the text monitor as in production: from the latest offsets, on processing-time triggers, with a health table.

    Given ``topics``, usually :class:`~depotwatch.sources.broker.KafkaTopics`, it runs until it is
    stopped. Otherwise it simulates a live run: the monitor subscribes to an empty folder, the stored
    topics in ``data_dir`` are written to that folder, and it stops once it has processed them.
    """
    if not (topics or data_dir):
        raise ValueError(
            "the live monitor needs topics to subscribe to, or stored ones to rehearse with"
        )
    folder = resolve_job_folder(spark, out_dir, "live-monitor")
    source = topics or FolderTopics(folder / "topics", "latest")
    # A simulated run's single batch spans many time buckets, which distributes hot keys without replicating rows per salt.
    settings = settings if topics else replace(settings, live_salts=1)
    job = StreamJob(
        folder,
        source,
        with_reading_metrics(settings),
        live=True,
        backlog=None if topics else data_dir,
    )
    with job, health_log(job) as health:
        reports = _start_text_reports(job, echo, echo_lines)
        if topics:
            job.wait(meanwhile=health.poll)
        else:
            source.deliver(read_topic_messages(spark, data_dir, settings), "rehearsal")
            job.catch_up()
    return read_all(reports, "report").select(
        "report", "batch_id", "title", "written_at", "line_no", "line"
    )


def _start_text_reports(
    job: StreamJob, echo: Echo | None, echo_lines: int
) -> dict[str, Table]:
    layouts = text_layouts(job.settings)
    return {
        feed.name: start_report(job, feed, layouts[feed.name], echo, echo_lines)
        for feed in monitor_feeds(job)
    }
