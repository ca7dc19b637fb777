"""Tumbling, sliding and session window aggregations.

By default late readings are always included: each micro-batch writes partial aggregates to a table that
merges them, so the result does not depend on batch boundaries or arrival order. For an append-only table of
final rows, set ``allowed_lateness``. Open windows are then held in Spark's state store, and each is appended
once, when the watermark has passed it. In that mode, readings behind the watermark are dropped, and those dated
more than ``max_clock_lead`` after their arrival are written to the ``dated_ahead`` table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, session_window, when

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import (
    FOREVER,
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    format_interval,
)
from depotwatch.functions.folds import (
    MergeableAggs,
    to_merge_aggs,
    agg_exprs,
    max_agg,
    count_if_agg,
    total,
)
from depotwatch.functions.status import (
    is_alert,
    exceeds_limit,
    is_kind,
    classify_status,
)
from depotwatch.operators.readings import drop_future_dated, filter_complete
from depotwatch.operators.sessions import sessionize
from depotwatch.storage.tables import PartialAggregateTable, Table
from depotwatch.streaming.job import Feed, Source, StreamJob, create_stream_job
from depotwatch.streaming.sinks import start_running_totals


def stream_window_status(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    window: timedelta = 10 * SECOND,
    allowed_lateness: timedelta = FOREVER,
    max_clock_lead: timedelta = MINUTE,
    live: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute one status per warehouse and tumbling window from the maximum reading of each sensor kind.

    This is less noisy than one row per reading pair. Windows missing a sensor kind are stored with a null status.
    """
    aggs = {
        "suhu": max_agg(when(is_kind(settings.temperature), col("reading"))),
        "kelembaban": max_agg(when(is_kind(settings.humidity), col("reading"))),
        "readings": count_if_agg(),
    }

    def with_status(windows: DataFrame) -> DataFrame:
        return windows.withColumn(
            "status",
            when(
                isnotnull("suhu") & isnotnull("kelembaban"), classify_status(settings)
            ),
        )

    tumbling_window = F.window("event_time", format_interval(window))
    with create_stream_job(
        spark, "window-status", source, out_dir, settings, live
    ) as job:
        table = _start_window_aggregation(
            job,
            "window_status",
            job.readings(),
            tumbling_window,
            aggs,
            with_status,
            allowed_lateness,
            max_clock_lead,
        )
        job.wait()
    return table.read().filter("status is not null")


def stream_sustained_humidity(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    window: timedelta = HOUR,
    slide: timedelta = 15 * MINUTE,
    min_readings: int = 3,
    allowed_lateness: timedelta = FOREVER,
    max_clock_lead: timedelta = MINUTE,
    live: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Detect sliding windows in which most of a warehouse's humidity readings exceed the limit.

    The table stores every window along with a ``warning`` flag, because a late reading can set or clear it.
    """
    sensor = settings.humidity
    aggs = {
        "readings": count_if_agg(),
        "high_readings": count_if_agg(is_alert(sensor)),
        "sum_kelembaban": total("reading"),
    }

    def with_warning(windows: DataFrame) -> DataFrame:
        mostly_high = (col("readings") >= min_readings) & expr(
            "2 * high_readings > readings"
        )
        return windows.withColumns(
            {
                "mean_kelembaban": expr("sum_kelembaban / readings"),
                "warning": mostly_high,
            }
        )

    sliding_window = F.window(
        "event_time", format_interval(window), format_interval(slide)
    )
    with create_stream_job(
        spark, "sustained-humidity", source, out_dir, settings, live
    ) as job:
        table = _start_window_aggregation(
            job,
            "sustained_humidity",
            job.readings(sensor),
            sliding_window,
            aggs,
            with_warning,
            allowed_lateness,
            max_clock_lead,
        )
        job.wait()
    return table.read().filter("warning").drop("sum_kelembaban", "warning")


def stream_alert_sessions(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    quiet: timedelta = 30 * MINUTE,
    allowed_lateness: timedelta = FOREVER,
    max_clock_lead: timedelta = MINUTE,
    live: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sessionize each warehouse's temperature and humidity alerts into tickets, using ``quiet`` as the session gap.

    By default a ticket is written as soon as its first alert arrives. Subsequent alerts extend it, and a late
    alert can merge two tickets.
    """
    aggs = {
        "temperature_alerts": count_if_agg(is_kind(settings.temperature)),
        "humidity_alerts": count_if_agg(is_kind(settings.humidity)),
    }
    with create_stream_job(
        spark, "alert-sessions", source, out_dir, settings, live
    ) as job:
        alerts = filter_complete(job.readings()).filter(exceeds_limit(settings))
        if allowed_lateness == FOREVER:
            tickets = _upsert_tickets(job, alerts, quiet, aggs)
        else:
            watermarked = _with_watermark(job, alerts, allowed_lateness, max_clock_lead)
            tickets = _append_closed_tickets(job, watermarked, quiet, aggs)
        job.wait()
    return tickets.read()


def _start_window_aggregation(
    job: StreamJob,
    name: str,
    readings: DataFrame,
    window: Column,
    aggs: MergeableAggs,
    finalize: Callable[[DataFrame], DataFrame],
    allowed_lateness: timedelta,
    max_clock_lead: timedelta,
) -> PartialAggregateTable | Table:
    """Start a query that maintains a table of ``aggs`` per warehouse and window, plus columns added by ``finalize``."""
    readings = filter_complete(readings)
    if allowed_lateness == FOREVER:
        feed = Feed(
            name,
            readings.withColumn("window_start", window["start"]),
            job.settings.upsert_trigger,
        )
        return start_running_totals(
            job, feed, ["gudang_id", "window_start"], aggs, finalize
        )
    watermarked = _with_watermark(job, readings, allowed_lateness, max_clock_lead)
    aggregated = watermarked.groupBy("gudang_id", window).agg(*agg_exprs(aggs))
    closed_windows = finalize(
        aggregated.selectExpr("gudang_id", "window.start as window_start", *aggs)
    )
    return job.append(
        Feed(name, closed_windows, job.settings.status_trigger, stateful=True)
    )


def _upsert_tickets(
    job: StreamJob, alerts: DataFrame, quiet: timedelta, aggs: MergeableAggs
) -> PartialAggregateTable:
    def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
        return sessionize(
            partial_sessions,
            ["gudang_id"],
            quiet,
            to_merge_aggs(aggs),
            span=("started_at", "ended_at"),
        )

    span_cols = [col("event_time").alias(name) for name in ("started_at", "ended_at")]
    initial_sessions = alerts.select(
        "gudang_id",
        *span_cols,
        *[agg.value.cast("bigint").alias(name) for name, agg in aggs.items()],
    )
    tickets = PartialAggregateTable(
        job.folder / "tickets", initial_sessions.schema, merge_sessions
    )
    feed = Feed("tickets", initial_sessions, job.settings.upsert_trigger)
    job.each_batch(
        feed, lambda batch, batch_id: tickets.add(merge_sessions(batch), batch_id)
    )
    return tickets


def _append_closed_tickets(
    job: StreamJob, alerts: DataFrame, quiet: timedelta, aggs: MergeableAggs
) -> Table:
    tickets = alerts.groupBy(
        "gudang_id", session_window("event_time", format_interval(quiet))
    ).agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        *agg_exprs(aggs),
    )
    closed_tickets = tickets.drop("session_window")
    return job.append(
        Feed("tickets", closed_tickets, job.settings.status_trigger, stateful=True)
    )


def _with_watermark(
    job: StreamJob, readings: DataFrame, delay: timedelta, max_clock_lead: timedelta
) -> DataFrame:
    # Quarantine future-dated readings: one clock a year ahead would advance the watermark past that year's windows.
    future_dated = readings.filter(
        micros_between("kafka_timestamp", "event_time") > to_micros(max_clock_lead)
    )
    job.append(
        Feed(
            "dated_ahead",
            future_dated.drop("payload", "well_formed"),
            job.settings.status_trigger,
        )
    )
    return drop_future_dated(readings, max_clock_lead).withWatermark(
        "event_time", format_interval(delay)
    )
