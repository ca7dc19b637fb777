"""Remove duplicate readings caused by producer retries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import FOREVER, HOUR, floor_time, format_interval
from depotwatch.operators.readings import filter_complete
from depotwatch.storage.tables import Table, cached, partition_values
from depotwatch.streaming.job import Feed, Source, StreamJob, create_stream_job
from depotwatch.streaming.sinks import write_batch

UNIQUE_SCHEMA = "kind string, gudang_id string, event_time timestamp, reading int, event_hour bigint, batch_id bigint"

_DEDUP_KEYS = ["kind", "gudang_id", "event_time", "reading"]


def stream_dedup_readings(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    horizon: timedelta = FOREVER,
    live: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate both streams into an append-only table, regardless of how often or how late a reading is resent.

    Retries can arrive days later, which is too long to retain every reading in a state store. Instead, each
    micro-batch is anti-joined against the matching ``event_hour`` partitions of the target table. If retries are
    known to arrive within ``horizon``, a watermark and Spark's state store are used, avoiding that table read.
    """
    with create_stream_job(spark, "dedup", source, out_dir, settings, live) as job:
        readings = filter_complete(job.readings())
        if horizon == FOREVER:
            table = _append_deduplicated(job, readings.select(*_DEDUP_KEYS))
        else:
            watermarked = readings.withWatermark(
                "kafka_timestamp", format_interval(horizon)
            )
            deduplicated = watermarked.select(
                *_DEDUP_KEYS, "kafka_timestamp"
            ).dropDuplicatesWithinWatermark(_DEDUP_KEYS)
            table = job.append(Feed("unique_readings", deduplicated, stateful=True))
        job.wait()
    return table.read().select(*_DEDUP_KEYS)


def _append_deduplicated(job: StreamJob, readings: DataFrame) -> Table:
    table = Table(
        job.folder / "unique_readings", UNIQUE_SCHEMA, "event_hour", "batch_id"
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.distinct().withColumn(
            "event_hour", unix_seconds(floor_time("event_time", HOUR))
        )
        if not table.folder.exists():
            write_batch(table, incoming, batch_id)
            return
        with cached(incoming):
            partition_filter = col("event_hour").isin(
                partition_values(incoming, "event_hour")
            )
            existing = table.read().filter(
                partition_filter & (col("batch_id") < batch_id)
            )
            write_batch(
                table, incoming.join(existing, _DEDUP_KEYS, "left_anti"), batch_id
            )

    job.each_batch(
        Feed("unique_readings", readings, job.settings.upsert_trigger), append_batch
    )
    return table
