"""Repair and republish quarantined messages."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    collect_set,
    translate,
    trim,
    when,
)

from depotwatch.config import DEFAULTS, Sensor, Settings
from depotwatch.functions.payload import (
    encode_payload,
    decode_header,
    encode_headers,
    decode_utf8,
    parse_rounded_reading,
)
from depotwatch.functions.status import by_kind
from depotwatch.operators.readings import decode
from depotwatch.operators.rows import skew_safe_join, union_all
from depotwatch.plans.ingest.decoding import rejection_reason
from depotwatch.sources.folder import FolderTopics
from depotwatch.sources.tables import read_table, read_topic_readings
from depotwatch.sources.topics import TopicSink
from depotwatch.storage.folders import resolve_job_folder
from depotwatch.storage.tables import overwrite_table

_SOURCE_OFFSET_KEYS = ["topic", "kafka_partition", "kafka_offset"]


def quarantine_redrive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    outlet: TopicSink | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Repair and republish quarantined messages with quoted or fractional readings or non-canonical warehouse ids.

    An id is non-canonical if it matches the ``warehouses`` table only after trimming spaces and ignoring ASCII case.
    Published messages are logged to a folder, so reruns are idempotent. Without an ``outlet``, the log is the only sink.
    Returns every quarantined message with a ``republished`` flag.
    """
    folder = resolve_job_folder(spark, out_dir, "redrive")
    normalized_id = translate(
        trim("gudang_id"), ascii_uppercase, ascii_lowercase
    ).alias("spelling")
    id_lookup = (
        read_table(spark, data_dir, "warehouses")
        .groupBy(normalized_id)
        .agg(collect_set("gudang_id").alias("ids"))
    )
    messages = skew_safe_join(
        read_topic_readings(spark, data_dir, settings).select("*", normalized_id),
        id_lookup,
        ["spelling"],
        "left",
    )
    corrected_id = when(~array_contains("ids", col("gudang_id")), array_min("ids"))
    validated = messages.withColumns(
        {"reason": rejection_reason(settings), "listed_id": corrected_id}
    ).drop("spelling", "ids")
    quarantine = overwrite_table(
        validated.filter("reason is not null or listed_id is not null"),
        folder / "quarantine",
    )

    reading = by_kind(
        settings,
        lambda sensor: parse_rounded_reading(decode_utf8(col("payload")), sensor),
    )
    repaired = quarantine.withColumns(
        {"gudang_id": coalesce("listed_id", "gudang_id"), "reading": reading}
    )
    publish_log = FolderTopics(folder / "topics")
    source_cols = [
        "topic",
        decode_header("kafka_partition", "int"),
        decode_header("kafka_offset", "bigint"),
    ]
    pending = repaired.filter(rejection_reason(settings).isNull()).join(
        publish_log.read().select(source_cols), _SOURCE_OFFSET_KEYS, "left_anti"
    )
    payload = by_kind(
        settings, lambda sensor: encode_payload(sensor, settings.sender_zone)
    )
    outgoing = pending.select(
        "topic", payload.alias("payload"), encode_headers(*_SOURCE_OFFSET_KEYS[1:])
    ).distinct()
    if outlet:
        outlet.publish(outgoing)
    publish_log.publish(outgoing)

    def read_published(sensor: Sensor) -> DataFrame:
        decoded = decode(
            publish_log.read().filter(col("topic") == sensor.topic),
            sensor,
            settings.sender_zone,
        )
        return decoded.select(
            *source_cols,
            "gudang_id",
            "reading",
            "event_time",
            col("payload").cast("string"),
        )

    result = quarantine.select("kind", *_SOURCE_OFFSET_KEYS).join(
        union_all(map(read_published, settings.sensors)), _SOURCE_OFFSET_KEYS, "left"
    )
    return result.selectExpr(
        "kind",
        *_SOURCE_OFFSET_KEYS[1:],
        "payload is not null as republished",
        "gudang_id",
        "reading",
        "event_time",
        "payload",
    )
