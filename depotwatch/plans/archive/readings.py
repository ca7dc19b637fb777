"""Upsert and retention jobs for the readings archive."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import HOUR, floor_time, utc_date
from depotwatch.operators.readings import filter_complete
from depotwatch.sources.tables import (
    read_history,
    read_sensor_history,
    read_topic_readings,
)
from depotwatch.storage.folders import resolve_job_folder
from depotwatch.storage.tables import MergeTable, overwrite_table

ARCHIVE_SCHEMA = (
    "kind string, gudang_id string, event_time timestamp, reading int, kafka_timestamp timestamp, is_new boolean, "
    "event_day date"
)
FULL_DETAIL_FROM = datetime(2024, 3, 1, tzinfo=UTC)


def merge_readings(
    archive: MergeTable, readings: DataFrame, is_new: bool, label: str | None = None
) -> None:
    """Upsert by sensor and event time, keeping the latest arrival, then the highest reading, whatever the merge order."""
    incoming = filter_complete(readings).withColumns(
        {"is_new": lit(is_new), "event_day": utc_date("event_time")}
    )
    archive.merge(incoming.select(*archive.schema.names), _get_latest_versions, label)


def history_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert topic messages into the archive, deduplicating overlaps and retries and applying corrections.

    The history tables are loaded once. Day partitions without incoming readings are not rewritten, and ``is_new``
    flags the readings missing from the history tables.
    """
    archive = MergeTable(
        resolve_job_folder(spark, out_dir, "archive") / "readings",
        ARCHIVE_SCHEMA,
        "event_day",
    )
    merge_readings(
        archive, read_history(spark, data_dir, settings), is_new=False, label="history"
    )
    merge_readings(archive, read_topic_readings(spark, data_dir, settings), is_new=True)
    return archive.read().drop("event_day")


def history_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    full_detail_from: datetime = FULL_DETAIL_FROM,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a downsampled temperature archive: hourly summaries for old readings, full detail for recent ones.

    The source is not modified. The job fails unless every warehouse's count and sum are preserved.
    """
    readings = filter_complete(
        read_sensor_history(spark, data_dir, settings.temperature)
    )
    deduplicated = readings.select("gudang_id", "event_time", "reading").distinct()
    is_old = col("event_time") < full_detail_from
    periods = deduplicated.groupBy(
        "gudang_id",
        when(is_old, floor_time("event_time", HOUR))
        .otherwise(col("event_time"))
        .alias("period_start"),
        when(is_old, "hour").otherwise("raw").alias("grain"),
    ).agg(
        count("*").alias("readings"),
        count_if(col("reading") > settings.temperature.limit).alias("high_readings"),
        F.min("reading").alias("min_suhu"),
        F.max("reading").alias("max_suhu"),
        F.sum("reading").alias("sum_suhu"),
    )
    written = overwrite_table(
        periods, resolve_job_folder(spark, out_dir, "retention") / "temperature_archive"
    )
    validate_totals(deduplicated, written)
    return written


def validate_totals(readings: DataFrame, periods: DataFrame) -> None:
    """Raise unless each warehouse's count and sum in ``periods`` exactly match those of ``readings``."""
    expected = readings.select(
        "gudang_id", lit(1).alias("readings"), col("reading").alias("sum_suhu")
    )
    negated_actual = periods.select("gudang_id", -col("readings"), -col("sum_suhu"))
    differences = (
        expected.union(negated_actual)
        .groupBy("gudang_id")
        .agg(F.sum("readings").alias("n"), F.sum("sum_suhu").alias("sum"))
    )
    if mismatch := differences.filter("n <> 0 or sum <> 0").first():
        raise RuntimeError(
            f"the smaller archive does not add up for warehouse {mismatch.gudang_id!r}"
        )


def _get_latest_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    versions = stored.unionByName(incoming).groupBy(
        "kind", "gudang_id", "event_time", "event_day"
    )
    latest = F.max(struct("kafka_timestamp", "reading")).alias("winner")
    return versions.agg(latest, F.min("is_new").alias("is_new")).select("*", "winner.*")
