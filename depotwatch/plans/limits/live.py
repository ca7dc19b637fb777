"""Streaming alerts evaluated against limits that change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, when

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.status import by_kind, exceeds_limit, is_kind
from depotwatch.operators.bitemporal import bitemporal_as_of_join
from depotwatch.operators.readings import SENSOR_KEYS
from depotwatch.operators.rows import skew_safe_join, union_all
from depotwatch.operators.series import time_series
from depotwatch.plans.limits.changes import limit_or_default
from depotwatch.sources.tables import SCHEMAS, stream_table
from depotwatch.sources.topics import TopicSource
from depotwatch.storage.folders import Folder
from depotwatch.storage.tables import MaterializeFn, Table, cached, passing_steps
from depotwatch.streaming.job import Feed, create_stream_job
from depotwatch.streaming.ordered import get_active_decisions
from depotwatch.streaming.sinks import write_batch

_MESSAGE_SCHEMA = (
    "kind string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, "
    "gudang_id string, event_time timestamp, reading int"
)


class LimitMonitor:
    """Stores ingested limit changes and readings, and maintains a changelog of the resulting alerts.

    Alerts are logged with ``change`` 1 and retracted with ``change`` -1. Retractions occur only when the change feed
    lags: a late change triggers re-evaluation of already processed messages that arrived since it was recorded.
    """

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS) -> None:
        def create_batch_table(name: str, schema: str) -> Table:
            return Table(folder / name, f"{schema}, batch_id bigint", "batch_id")

        self.settings = settings
        self.changes = create_batch_table("known_limits", SCHEMAS["limit_changes"])
        self.readings = create_batch_table("judged_readings", _MESSAGE_SCHEMA)
        self.log = create_batch_table(
            "limit_alerts",
            f"{_MESSAGE_SCHEMA}, upper_limit int, change_id bigint, change int",
        )

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch of readings and changes, and log its alerts. Reprocessing a batch is idempotent."""
        with cached(batch):
            write_batch(
                self.changes, batch.filter("change_id is not null").distinct(), batch_id
            )
            write_batch(self.readings, batch.filter("reading is not null"), batch_id)
        is_new = col("batch_id") == batch_id
        new_changes = self.changes.read().filter(is_new)
        min_recorded_at = lit(
            new_changes.agg(F.min(unix_micros("recorded_at"))).first()[0]
        ).cast("bigint")

        def read_affected_rows(table: Table) -> DataFrame:
            recent = table.read().filter(
                ~is_new & (col("kafka_timestamp") >= timestamp_micros(min_recorded_at))
            )
            return skew_safe_join(
                recent,
                new_changes.select(*SENSOR_KEYS).distinct(),
                SENSOR_KEYS,
                "left_semi",
            )

        with passing_steps(self.log.folder.spark) as materialize_step:
            pending = (
                self.readings.read()
                .filter(is_new)
                .unionByName(read_affected_rows(self.readings))
            )
            alerts = self._judge(pending.drop("batch_id"), materialize_step)
            retractions = read_affected_rows(self.log).withColumn(
                "change", -col("change")
            )
            grouped_deltas = union_all(
                [alerts.withColumn("change", lit(1)), retractions]
            ).groupBy(alerts.columns)
            write_batch(
                self.log,
                materialize_step(
                    grouped_deltas.agg(F.sum("change").alias("change")).filter(
                        "change <> 0"
                    )
                ),
                batch_id,
            )

    def _judge(self, readings: DataFrame, materialize_step: MaterializeFn) -> DataFrame:
        limit_versions = self.changes.read().select(
            *SENSOR_KEYS,
            unix_micros("valid_from").alias("at"),
            unix_micros("recorded_at").alias("known_at"),
            struct("valid_from", "recorded_at", "change_id", "upper_limit").alias(
                "fact"
            ),
        )
        # Skip the lookup for readings that exceed neither the default nor any custom limit for their kind.
        min_limits = (
            self.changes.read()
            .agg(
                *[
                    F.min(when(is_kind(sensor), col("upper_limit"))).alias(sensor.kind)
                    for sensor in self.settings.sensors
                ]
            )
            .first()
        )
        min_limit = by_kind(
            self.settings, lambda sensor: lit(min_limits[sensor.kind]).cast("int")
        )
        candidates = readings.filter(
            exceeds_limit(self.settings) | (col("reading") > min_limit)
        )
        probes = candidates.withColumns(
            {
                "at": unix_micros("event_time"),
                "known_at": unix_micros("kafka_timestamp"),
            }
        )
        joined = bitemporal_as_of_join(
            time_series(self.settings, *SENSOR_KEYS),
            probes,
            limit_versions.dropna(),
            materialize_step,
        )
        limit = limit_or_default("fact.upper_limit", self.settings).alias("upper_limit")
        return joined.select(*readings.columns, limit, "fact.change_id").filter(
            "reading > upper_limit"
        )


def stream_custom_limit_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topics: TopicSource | None = None,
    live: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate both streams against per-warehouse limits while ingesting new limit change files.

    Each message is compared with the limit valid at its event time, using only changes recorded by its arrival time.
    A backdated change therefore neither raises nor retracts past alerts. Ties on ``valid_from`` are broken by latest
    ``recorded_at``, then highest ``change_id``. The default limit applies if no change matches or the message has no
    warehouse or timestamp.
    """
    with create_stream_job(
        spark, "limit-watch", topics or data_dir, out_dir, settings, live
    ) as job:
        monitor = LimitMonitor(job.folder, settings)
        readings = job.readings().select(monitor.readings.schema.names[:-1])
        readings_and_changes = union_all(
            [readings, stream_table(spark, data_dir, "limit_changes")]
        )
        job.each_batch(
            Feed("limit_alerts", readings_and_changes, settings.temperature.trigger),
            monitor.take,
        )
        job.wait()
    return get_active_decisions(monitor.log.read()).drop("kafka_timestamp")
