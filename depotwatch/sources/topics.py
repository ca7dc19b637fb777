"""Topic source and sink protocols for streaming jobs, and two read-only sources."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from depotwatch.config import Sensor
from depotwatch.sources.tables import MESSAGE_SCHEMA, stream_table
from depotwatch.storage.folders import Folder


class TopicSource(Protocol):
    """A streaming source of sensor messages."""

    def subscribe(self, sensor: Sensor) -> DataFrame:
        """Return the sensor's messages as a stream of ``kafka_partition, kafka_offset, kafka_timestamp, payload``."""


class TopicSink(Protocol):
    """A sink for messages with the columns ``topic``, ``payload`` (string) and optionally ``headers``."""

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch DataFrame of messages."""

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that publishes a streaming DataFrame of messages."""


@dataclass(frozen=True)
class TableTopics:
    """A source that streams the stored topic tables.

    By default, all available files are read in one micro-batch, so no replayed message is treated as late.
    Set ``files_per_batch`` to limit the number of files per micro-batch, oldest first.
    """

    spark: SparkSession
    data_dir: str
    files_per_batch: int | None = None

    def subscribe(self, sensor: Sensor) -> DataFrame:
        return stream_table(
            self.spark,
            self.data_dir,
            f"{sensor.kind}_topic",
            MESSAGE_SCHEMA,
            self.files_per_batch,
        )


@dataclass(frozen=True)
class JsonLinesTopics:
    """A source that streams JSON Lines files, one message per line, from a subfolder named after each topic.

    Partition and offset are null, and the file modification time is used as the arrival time.
    """

    folder: Folder

    def subscribe(self, sensor: Sensor) -> DataFrame:
        lines_df = self.folder.spark.readStream.text((self.folder / sensor.topic).path)
        return lines_df.select(
            lit(None).cast("int").alias("kafka_partition"),
            lit(None).cast("bigint").alias("kafka_offset"),
            col("_metadata.file_modification_time").alias("kafka_timestamp"),
            col("value").cast("binary").alias("payload"),
        )
