"""Notification throttling and alarm hysteresis to prevent alert storms and flapping."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import MINUTE
from depotwatch.functions.status import exceeds_limit
from depotwatch.operators.alarms import CLEARED, with_alarm_signals, throttle_alerts
from depotwatch.operators.readings import SENSOR_KEYS
from depotwatch.operators.series import time_series
from depotwatch.storage.tables import MaterializeFn
from depotwatch.streaming.job import Feed, Source, create_stream_job
from depotwatch.streaming.ordered import start_ordered_log, get_active_decisions


def stream_alert_cooldown(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    wait: timedelta = 15 * MINUTE,
    live: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Throttle notifications to at most one per ``wait`` for each sensor, and count the suppressed alerts.

    Late alerts are applied in event-time order, and any notifications they supersede are retracted.
    """

    def apply_cooldown(alerts: DataFrame, materialize_step: MaterializeFn) -> DataFrame:
        return throttle_alerts(alerts, wait, settings, materialize_step)

    with create_stream_job(spark, "cooldown", source, out_dir, settings, live) as job:
        feed = Feed(
            "notifications",
            job.readings().filter(exceeds_limit(settings)),
            settings.temperature.trigger,
        )
        log = start_ordered_log(
            job, feed, "held_back bigint", apply_cooldown, is_restart=lit(True)
        )
        job.wait()
    return get_active_decisions(log.read()).select(
        *SENSOR_KEYS, "event_time", "reading", "held_back"
    )


def stream_alarm_hysteresis(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    streak: int = 3,
    margin: int = 2,
    live: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Raise a temperature alarm after ``streak`` consecutive high readings, and clear it at ``margin`` below the limit.

    Late or corrected readings are applied in event-time order, and any transitions they invalidate are retracted.
    """

    def detect_transitions(
        readings: DataFrame, materialize_step: MaterializeFn
    ) -> DataFrame:
        with_signals = with_alarm_signals(
            readings, streak, settings.temperature.limit - margin, settings
        )
        signals = materialize_step(
            with_signals.filter("signal is not null").withColumnRenamed(
                "signal", "action"
            )
        )
        with_previous = time_series(settings, *SENSOR_KEYS).with_previous(signals)
        return with_previous.filter(
            col("action") != coalesce("previous.action", lit(CLEARED))
        )

    with create_stream_job(spark, "hysteresis", source, out_dir, settings, live) as job:
        feed = Feed(
            "alarm_switches",
            job.readings(settings.temperature),
            settings.temperature.trigger,
        )
        log = start_ordered_log(
            job,
            feed,
            "action string",
            detect_transitions,
            is_restart=col("action") == CLEARED,
        )
        job.wait()
    return get_active_decisions(log.read()).select(
        "gudang_id", "event_time", "action", col("reading").alias("suhu")
    )
