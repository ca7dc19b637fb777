"""Multi-hop pipeline from raw messages to cleaned readings to the hourly report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import HOUR, floor_to_multiple, to_micros, utc_date
from depotwatch.functions.status import in_range, is_alert, exceeds_limit, is_kind
from depotwatch.operators.nearby import RangeWindow
from depotwatch.operators.readings import SENSOR_KEYS, decode
from depotwatch.operators.rows import skew_safe_join, union_all
from depotwatch.operators.series import time_bucket_width
from depotwatch.sources.tables import MESSAGE_SCHEMA
from depotwatch.storage.folders import Folder
from depotwatch.storage.tables import (
    PartialAggregateTable,
    Table,
    cached,
    partition_values,
)
from depotwatch.streaming.job import Feed, Source, create_stream_job

_RAW_SCHEMA = f"kind string, {MESSAGE_SCHEMA}, load string"
_READINGS_SCHEMA = "kind string, gudang_id string, hour bigint, at bigint, kafka_timestamp timestamp, reading int"
_REPORT_SCHEMA = (
    "gudang_id string, hour_start timestamp, step bigint, readings bigint, alerts bigint, peak_suhu int, "
    "peak_kelembaban int, mean_suhu double, mean_kelembaban double, critical_readings bigint"
)
_REPORT_KEYS = ("gudang_id", "report_hour")


class CuratedTables:
    """Curated tables, updated incrementally in numbered steps: one per arrival day of each micro-batch.

    Each step appends only its own rows, which supersede earlier readings and report rows at read time (merge-on-read),
    so stored data is never rewritten. A step that is retried after a crash skips the tables it has already written.
    """

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS) -> None:
        self.settings = settings
        self.raw = Table(folder / "raw_messages", _RAW_SCHEMA, "load")
        self.invalid = Table(folder / "invalid_messages", _RAW_SCHEMA, "load")
        self.readings = PartialAggregateTable(
            folder / "readings",
            StructType.fromDDL(_READINGS_SCHEMA),
            _deduplicate_readings,
        )
        self.report = PartialAggregateTable(
            folder / "hourly_report",
            StructType.fromDDL(_REPORT_SCHEMA),
            _get_latest_report_rows,
        )

    def take(self, messages: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of messages tagged with ``kind`` through all tables, one arrival day at a time."""
        with cached(messages.withColumn("day", utc_date("kafka_timestamp"))) as batch:
            for step, day in enumerate(
                partition_values(batch, "day"), self._first_step(batch_id)
            ):
                load_id = f"{batch_id}-{step}"
                self.raw.replace(
                    batch.filter(col("day") == day).withColumn("load", lit(load_id))
                )
                self.clean(self.raw.read().filter(col("load") == load_id), step)
                self.summarise(step)

    def clean(self, raw: DataFrame, step: int) -> None:
        """Decode raw messages, add the valid ones to the readings table, and quarantine the rest."""
        sensors = self.settings.sensors
        timezone = self.settings.sender_zone
        is_valid = (
            expr("gudang_id <> '' and event_time is not null") & in_range(self.settings)
        ).eqNullSafe(True)
        event_micros = unix_micros("event_time")
        with cached(
            union_all(
                decode(raw.filter(is_kind(sensor)).drop("kind"), sensor, timezone)
                for sensor in sensors
            )
        ) as decoded:
            self.invalid.replace(decoded.filter(~is_valid))
            valid = decoded.filter(is_valid).withColumns(
                {
                    "at": event_micros,
                    "hour": floor_to_multiple(event_micros, to_micros(HOUR)),
                }
            )
            self.readings.add(_deduplicate_readings(valid), step)

    def summarise(self, step: int) -> None:
        """Recompute the report rows affected by the readings of ``step``, scanning only the surrounding hours."""
        new_readings = self._by_report_hour(self.readings.part(step))
        with cached(new_readings.select(*_REPORT_KEYS).distinct()) as affected_keys:
            candidates = (
                union_all([new_readings, self._earlier(step, affected_keys)])
                if step
                else new_readings
            )
            if (
                to_micros(self.settings.stretch)
                or time_bucket_width(new_readings.sparkSession)
            ) >= to_micros(HOUR):
                # One task can handle a warehouse's full hour, so deduplication and aggregation share a single shuffle.
                candidates = candidates.repartition(*_REPORT_KEYS)
            deduplicated = _deduplicate_readings(candidates, "report_hour")
            self.report.add(
                self._hourly(deduplicated).withColumn("step", lit(step).cast("bigint")),
                step,
            )

    def _earlier(self, step: int, affected_keys: DataFrame) -> DataFrame:
        """Return the readings stored before ``step`` for ``affected_keys``, including superseded ones."""
        tolerance = to_micros(self.settings.tolerance)
        hour = to_micros(HOUR)
        hour_starts = map(int, partition_values(affected_keys, "report_hour"))
        hours_to_scan = {
            start + offset
            for start in hour_starts
            for offset in range(-tolerance // hour * hour, hour + tolerance, hour)
        }
        stored = self.readings.other_parts(step).filter(
            col("hour").isin(sorted(hours_to_scan))
        )
        return skew_safe_join(
            self._by_report_hour(stored), affected_keys, _REPORT_KEYS, "left_semi"
        )

    def _by_report_hour(self, readings: DataFrame) -> DataFrame:
        return readings.withColumn("report_hour", explode(self._hours_in_reach()))

    def _hours_in_reach(self) -> Column:
        """Return a reading's own hour and, for humidity, any other hours where it could confirm a temperature alert."""
        tolerance = when(
            is_kind(self.settings.humidity), to_micros(self.settings.tolerance)
        ).otherwise(0)
        return sequence(
            floor_to_multiple(col("at") - tolerance, to_micros(HOUR)),
            col("at") + tolerance,
            lit(to_micros(HOUR)),
        )

    def _hourly(self, readings: DataFrame) -> DataFrame:
        temperature, humidity = self.settings.sensors
        range_window = RangeWindow(
            _REPORT_KEYS, self.settings.tolerance, self.settings.stretch
        )
        flagged = readings.withColumn("damp", is_alert(humidity).cast("int"))
        hour_readings = range_window.measure(
            flagged, damp_nearby=range_window.total("damp")
        ).filter("hour = report_hour")
        sensors_by_name = {"suhu": temperature, "kelembaban": humidity}
        return hour_readings.groupBy(
            "gudang_id", timestamp_micros("hour").alias("hour_start")
        ).agg(
            count("*").alias("readings"),
            count_if(exceeds_limit(self.settings)).alias("alerts"),
            *[
                agg_func(when(is_kind(sensor), col("reading"))).alias(
                    f"{prefix}_{name}"
                )
                for prefix, agg_func in (("peak", F.max), ("mean", avg))
                for name, sensor in sensors_by_name.items()
            ],
            count_if(is_alert(temperature) & (col("damp_nearby") > 0)).alias(
                "critical_readings"
            ),
        )

    def _first_step(self, batch_id: int) -> int:
        loads = [
            name.removeprefix("load=").split("-")
            for name in self.raw.folder.names()
            if name.startswith("load=")
        ]
        return max(
            (int(step) + 1 for batch, step in loads if int(batch) < batch_id), default=0
        )


def monitor_curated_tables(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    live: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain raw, cleaned and hourly report tables in one job, so that correcting a reading retracts its alerts.

    A valid message has a non-empty warehouse ID, an event time and a value within its sensor's range. Readings are
    deduplicated per sensor and event time, keeping the latest arrival and breaking ties by highest value. Late data is
    never dropped. The report has reading and alert counts, peaks and means per warehouse and hour, plus the number of
    temperature alerts confirmed by a humidity alert within the pairing tolerance.
    """
    with create_stream_job(spark, "curated", source, out_dir, settings, live) as job:
        tables = CuratedTables(job.folder, settings)
        messages = union_all(
            job.topics.subscribe(sensor).withColumn("kind", lit(sensor.kind))
            for sensor in settings.sensors
        )
        job.each_batch(
            Feed("curated_tables", messages, settings.upsert_trigger), tables.take
        )
        job.wait()
    return tables.report.read().drop("step")


def _deduplicate_readings(readings: DataFrame, *more_keys: str) -> DataFrame:
    keys = [*more_keys, *SENSOR_KEYS, "hour", "at"]
    latest = F.max(struct("kafka_timestamp", "reading")).alias("last")
    return readings.groupBy(keys).agg(latest).select(*keys, "last.*")


def _get_latest_report_rows(report: DataFrame) -> DataFrame:
    keys = ["gudang_id", "hour_start"]
    latest = max_by(struct(report.drop(*keys).columns), "step").alias("newest")
    return report.groupBy(keys).agg(latest).select(*keys, "newest.*")
