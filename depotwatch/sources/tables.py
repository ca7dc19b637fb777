"""Readers for the input tables, each a Parquet file or folder ``NAME.parquet`` with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from depotwatch.config import DEFAULTS, Sensor, Settings
from depotwatch.operators.readings import decode
from depotwatch.operators.rows import union_all
from depotwatch.storage.folders import Folder

MESSAGE_SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, payload binary"

SCHEMAS = {
    "reading_outbox": "record_id bigint, kind string, gudang_id string, reading int, event_time timestamp",
    "warehouses": "gudang_id string, region_name string, goods_class string",
    "limit_changes": (
        "change_id bigint, gudang_id string, kind string, upper_limit int, valid_from timestamp, recorded_at timestamp"
    ),
    "stock_lots": (
        "lot_id bigint, parent_lot_id bigint, gudang_id string, goods_class string, units int, "
        "stored_from timestamp, stored_until timestamp"
    ),
    "lot_inspections": "inspection_id bigint, lot_id bigint, inspected_at timestamp, damaged boolean, remark string",
}


def table_location(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the storage location of the table ``name``."""
    return Folder(spark, str(data_dir)) / f"{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read an input table, selecting only the columns in its schema regardless of partitioning."""
    table_schema = StructType.fromDDL(schema or SCHEMAS[name])
    return (
        spark.read.schema(table_schema)
        .parquet(table_location(spark, data_dir, name).path)
        .selectExpr(*table_schema.names)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, including files that are added later."""
    location = table_location(spark, data_dir, name)
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        location.path.removesuffix("parquet") + "{parquet}"
        if location.is_file()
        else location.path
    )


def read_sensor_history(
    spark: SparkSession, data_dir: str, sensor: Sensor
) -> DataFrame:
    """Read a sensor's history table as ``kind, gudang_id, reading, kafka_timestamp, event_time``."""
    schema = f"gudang_id string, `{sensor.field}` int, kafka_timestamp timestamp, event_time timestamp"
    history_df = read_table(spark, data_dir, f"{sensor.kind}_history", schema)
    return history_df.select(lit(sensor.kind).alias("kind"), "*").withColumnRenamed(
        sensor.field, "reading"
    )


def read_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the historical readings of both sensors. Filtering on ``kind`` prunes the scan of the other table."""
    return union_all(
        read_sensor_history(spark, data_dir, sensor) for sensor in settings.sensors
    )


def read_sensor_messages(
    spark: SparkSession, data_dir: str, sensor: Sensor
) -> DataFrame:
    """Read the raw messages from a sensor's topic table."""
    return read_table(
        spark, data_dir, f"{sensor.kind}_topic", MESSAGE_SCHEMA
    ).withColumn("topic", lit(sensor.topic))


def get_topic_size_bytes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> int:
    """Return the total size of both topic tables in bytes."""
    return sum(
        table_location(spark, data_dir, f"{sensor.kind}_topic").size()
        for sensor in settings.sensors
    )


def read_topic_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read and decode the messages from both topic tables."""
    return union_all(
        decode(
            read_sensor_messages(spark, data_dir, sensor), sensor, settings.sender_zone
        )
        for sensor in settings.sensors
    )


def read_topic_messages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the raw messages from both topic tables and add a ``kind`` column."""
    return union_all(
        read_sensor_messages(spark, data_dir, sensor).withColumn(
            "kind", lit(sensor.kind)
        )
        for sensor in settings.sensors
    )
