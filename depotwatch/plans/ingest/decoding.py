"""Decode raw messages into typed readings, quarantine invalid messages and detect schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    from_json,
    is_variant_null,
    length,
    lit,
    lower,
    map_from_arrays,
    map_keys,
    regexp_extract,
    schema_of_variant,
    transform_values,
    when,
)

from depotwatch.config import DEFAULTS, Sensor, Settings
from depotwatch.functions.payload import (
    has_canonical_layout,
    is_json_object,
    decode_utf8,
)
from depotwatch.functions.status import by_kind, in_range
from depotwatch.operators.rows import union_all
from depotwatch.sources.tables import read_sensor_messages, read_topic_readings
from depotwatch.storage.folders import resolve_job_folder
from depotwatch.storage.tables import Table, cached, overwrite_table
from depotwatch.streaming.job import Feed, Source, create_stream_job
from depotwatch.streaming.sinks import write_batch

_ENVELOPE_SCHEMA = (
    "kind string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp"
)
ACCEPTED_SCHEMA = f"{_ENVELOPE_SCHEMA}, gudang_id string, reading int, event_time timestamp, batch_id bigint"
QUARANTINE_SCHEMA = f"{_ENVELOPE_SCHEMA}, reason string, payload_bytes int, payload binary, batch_id bigint"


def decode_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one typed reading per message from both topics, with event and broker time. Invalid input yields nulls."""
    readings = read_topic_readings(spark, data_dir, settings).select(
        "kind",
        "kafka_partition",
        "kafka_offset",
        "gudang_id",
        "reading",
        "kafka_timestamp",
        "event_time",
    )
    return overwrite_table(
        readings, resolve_job_folder(spark, out_dir, "decode") / "readings"
    )


def rejection_reason(settings: Settings) -> Column:
    """Return the reason code of the first validation check a decoded message fails, or null if it is valid."""
    return (
        when(coalesce(length("payload"), lit(0)) == 0, "empty")
        .when(~col("well_formed"), "malformed")
        .when(coalesce("gudang_id", lit("")) == "", "no_warehouse")
        .when(col("reading").isNull(), "bad_reading")
        .when(~in_range(settings), "out_of_range")
        .when(col("event_time").isNull(), "bad_time")
    )


def quarantine_messages(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    live: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate both streams and quarantine the messages that the monitor would drop or misread.

    Valid readings go to the ``accepted`` table. Invalid messages go to ``quarantine`` with a rejection
    reason and their raw payload, so they can be replayed once the producer is fixed.
    """
    job = create_stream_job(spark, "quarantine", source, out_dir, settings, live)
    accepted = Table(job.folder / "accepted", ACCEPTED_SCHEMA, "batch_id")
    quarantine = Table(job.folder / "quarantine", QUARANTINE_SCHEMA, "batch_id")
    is_rejected = col("reason").isNotNull()

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            write_batch(accepted, batch.filter(~is_rejected), batch_id)
            write_batch(quarantine, batch.filter(is_rejected), batch_id)

    with job:
        validated = job.readings().withColumns(
            {
                "reason": rejection_reason(settings),
                "payload_bytes": coalesce(length("payload"), lit(0)),
            }
        )
        pruned = validated.withColumn("payload", when(is_rejected, col("payload")))
        job.each_batch(Feed("validation", pruned), route_batch)
        job.wait()
    return quarantine.read().drop("payload", "batch_id")


def explode_payload_fields(messages: DataFrame, sensor: Sensor) -> DataFrame:
    """Return ``kind, kafka_timestamp, field_name, json_type`` for each top-level field of each well-formed message."""
    text = col("text")

    def infer_json_type(name: Column, value: Column) -> Column:
        variant_type = regexp_extract(schema_of_variant(value), "^[A-Z]+", 0)
        # 80.0 and an integer wider than 64 bits share a variant type, so use the raw text to distinguish them.
        raw_value = from_json(text, "map<string, string>")[name]
        return (
            when(value.isNull() | is_variant_null(value), "null")
            .when(
                variant_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"),
                lower(variant_type),
            )
            .when((variant_type == "BIGINT") | raw_value.rlike(r"^-?\d+$"), "integer")
            .otherwise("fractional")
        )

    inferred_types = transform_values(
        from_json(text, "map<string, variant>"), infer_json_type
    )
    types = when(has_canonical_layout(text, sensor), _declared_types(sensor)).when(
        is_json_object(text), inferred_types
    )
    with_types = messages.withColumn("text", decode_utf8(col("payload"))).withColumn(
        "types", types
    )
    fields = with_types.withColumn(
        "field_name", explode(array_distinct(map_keys("types")))
    )
    return fields.select(
        lit(sensor.kind).alias("kind"),
        "kafka_timestamp",
        "field_name",
        col("types")[col("field_name")].alias("json_type"),
    )


def payload_field_census(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect schema drift by profiling the observed payload fields and JSON types against the declared schema."""
    fields = union_all(
        explode_payload_fields(read_sensor_messages(spark, data_dir, sensor), sensor)
        for sensor in settings.sensors
    )
    field_stats = fields.groupBy("kind", "field_name", "json_type").agg(
        count("*").alias("messages"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    declared_type = by_kind(settings, _declared_types)[col("field_name")]
    return field_stats.withColumn(
        "expected", col("json_type").eqNullSafe(declared_type)
    )


def _declared_types(sensor: Sensor) -> Column:
    types = {"gudang_id": "string", sensor.field: "integer", "timestamp": "string"}
    return map_from_arrays(lit(list(types)), lit(list(types.values())))
