"""Publish readings as messages or export them as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline

from depotwatch.config import DEFAULTS, Sensor, Settings
from depotwatch.functions.payload import encode_payload, decode_header, encode_headers
from depotwatch.functions.status import by_kind
from depotwatch.operators.rows import union_all
from depotwatch.plans.monitor.feeds import append_alerts
from depotwatch.sources.folder import FolderTopics
from depotwatch.sources.tables import read_table, read_sensor_history
from depotwatch.sources.topics import JsonLinesTopics, TopicSink
from depotwatch.storage.folders import Folder, resolve_job_folder
from depotwatch.streaming.job import StreamJob


def build_outbox_messages(
    outbox: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one message per distinct outbox record of a known kind, with its sensor's topic and a ``record_id`` header."""
    records = outbox.filter(
        col("kind").isin([sensor.kind for sensor in settings.sensors])
    ).distinct()
    return records.select(
        by_kind(settings, lambda sensor: sensor.topic).alias("topic"),
        by_kind(
            settings, lambda sensor: encode_payload(sensor, settings.sender_zone)
        ).alias("payload"),
        encode_headers("record_id"),
    )


def publish_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    outlet: TopicSink | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Encode pending outbox readings as JSON messages and publish each to its sensor's topic.

    Published messages are logged to a folder, so a rerun with the same ``out_dir`` publishes only new records.
    Without an ``outlet``, the log replaces the broker. The result is read back from the log.
    """
    publish_log = FolderTopics(resolve_job_folder(spark, out_dir, "publish") / "topics")
    record_id = decode_header("record_id", "bigint")
    pending = read_table(spark, data_dir, "reading_outbox")
    if publish_log.deliveries():
        pending = pending.join(
            publish_log.read().select(record_id), "record_id", "left_anti"
        )
    messages = build_outbox_messages(pending, settings)
    if outlet:
        outlet.publish(messages)
    publish_log.publish(messages)
    published = publish_log.read().select(
        record_id, "topic", col("payload").cast("string")
    )

    def read_published(sensor: Sensor) -> DataFrame:
        fields = inline(array(from_json("payload", sensor.payload_schema)))
        return published.filter(col("topic") == sensor.topic).select(
            "*", fields.alias("gudang_id", "reading", "time_text")
        )

    return union_all(map(read_published, settings.sensors))


def export_json_lines(
    readings: DataFrame, sensor: Sensor, target: Folder, time_zone: str = "UTC"
) -> None:
    """Write one sensor's readings to the new folder ``target`` as JSON Lines, in the producers' payload format."""
    repartitioned = readings.repartition(
        int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    with target.parent.scratch("export") as staging_folder:
        repartitioned.select(encode_payload(sensor, time_zone)).write.text(
            staging_folder.path
        )
        staging_folder.move_to(target)


def replay_json_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the temperature archive as JSON Lines files and replay them through the alert stream, without a broker.

    A rerun with the same ``out_dir`` skips the export and reads only newly added files.
    """
    folder = resolve_job_folder(spark, out_dir, "json-replay")
    sensor = settings.temperature
    export_folder = folder / "json" / sensor.topic
    if not export_folder.exists():
        export_json_lines(
            read_sensor_history(spark, data_dir, sensor),
            sensor,
            export_folder,
            settings.sender_zone,
        )
    alerts = append_alerts(
        StreamJob(folder, JsonLinesTopics(folder / "json"), settings), sensor
    )
    return alerts.select("gudang_id", sensor.field, "event_time")
