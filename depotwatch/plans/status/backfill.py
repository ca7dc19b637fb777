"""Batch jobs that build tables of reading pairs, using the same rules and code as the live stream."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from depotwatch.config import DEFAULTS, SHORT_LABELS, Settings
from depotwatch.functions.clock import to_micros, micros_between, utc_date
from depotwatch.functions.status import classify_status
from depotwatch.operators.pairing import pair_stored
from depotwatch.operators.readings import threshold_alerts
from depotwatch.sources.tables import read_sensor_history
from depotwatch.storage.folders import resolve_job_folder
from depotwatch.storage.tables import Table

STATUS_SCHEMA = "gudang_id string, suhu int, kelembaban int, event_time timestamp, status string, event_day date"
EVIDENCE_SETTINGS = replace(DEFAULTS, labels=SHORT_LABELS)


def status_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the combined status table from stored history, overwriting the day partitions the run covers.

    A run covers every day with a temperature reading, even if the day has no pairs. The tolerance, thresholds
    and labels come from ``settings``.
    """
    table = Table(
        resolve_job_folder(spark, out_dir, "backfill") / "status",
        STATUS_SCHEMA,
        "event_day",
    )
    temperature, humidity = _read_sensor_histories(spark, data_dir, settings)
    pairs = pair_stored(temperature, humidity, settings).select(
        "*", classify_status(settings)
    )
    table.replace_covered(_with_event_day(pairs), _with_event_day(temperature))
    return table.read().drop("event_day")


def critical_pairs(
    spark: SparkSession, data_dir: str, *, settings: Settings = EVIDENCE_SETTINGS
) -> DataFrame:
    """Extract the pairs where temperature and humidity both exceed their thresholds, as evidence for damage claims.

    Both threshold filters are pushed down to the scan, so only high readings enter the join.
    """
    temperature, humidity = _read_sensor_histories(spark, data_dir, settings)
    temperature_alerts = threshold_alerts(temperature, settings.temperature)
    humidity_alerts = threshold_alerts(humidity, settings.humidity)
    return pair_stored(temperature_alerts, humidity_alerts, settings).select(
        "*", classify_status(settings)
    )


def status_late_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Repair a stored status table by adding the pairs that were missed because a reading arrived late.

    The table is initialized with the pairs of on-time readings, which are never recomputed. The repair
    joins only pairs involving a late reading and overwrites its own partitions, so it is idempotent.
    """
    folder = resolve_job_folder(spark, out_dir, "late-repair") / "status"
    table = Table(
        folder,
        f"{STATUS_SCHEMA}, delayed_side string, repaired boolean",
        "repaired",
        "event_day",
    )
    is_delayed = micros_between("event_time", "kafka_timestamp") > to_micros(
        settings.watermark_delay
    )
    histories = _read_sensor_histories(spark, data_dir, settings)
    temperature, humidity = (
        readings.withColumn("delayed", is_delayed) for readings in histories
    )
    initial_load_marker = folder / "_punctual_stored"
    if not initial_load_marker.exists():
        table.replace(
            _build_status_rows(
                temperature.filter("not delayed"),
                humidity.filter("not delayed"),
                settings,
            )
        )
        initial_load_marker.create()
    late_temperature_pairs = _build_status_rows(
        temperature.filter("delayed"), humidity, settings
    )
    late_humidity_pairs = _build_status_rows(
        temperature.filter("not delayed"), humidity.filter("delayed"), settings
    )
    overwrite_scope = _with_event_day(temperature).withColumn("repaired", lit(True))
    table.replace_covered(
        late_temperature_pairs.union(late_humidity_pairs), overwrite_scope
    )
    return table.read().drop("event_day", "repaired")


def _read_sensor_histories(
    spark: SparkSession, data_dir: str, settings: Settings
) -> list[DataFrame]:
    return [read_sensor_history(spark, data_dir, sensor) for sensor in settings.sensors]


def _with_event_day(df: DataFrame) -> DataFrame:
    return df.filter("event_time is not null").withColumn(
        "event_day", utc_date("event_time")
    )


def _build_status_rows(
    temperature: DataFrame, humidity: DataFrame, settings: Settings
) -> DataFrame:
    is_temperature_late = col("t_delayed")
    is_humidity_late = col("h_delayed")
    delayed_side = (
        when(is_temperature_late & is_humidity_late, "both")
        .when(is_temperature_late, settings.temperature.kind)
        .when(is_humidity_late, settings.humidity.kind)
        .otherwise("none")
    )
    return pair_stored(temperature, humidity, settings, carry=["delayed"]).select(
        "*",
        classify_status(settings),
        delayed_side.alias("delayed_side"),
        (is_temperature_late | is_humidity_late).alias("repaired"),
        utc_date("event_time").alias("event_day"),
    )
