"""Kafka topic source and sink. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from depotwatch.config import Sensor

MESSAGES_PER_TASK = 250_000


@dataclass(frozen=True)
class KafkaTopics:
    """Reads from and publishes to a Kafka cluster.

    ``start`` only applies to a stream without a checkpoint. By default, offsets that the brokers have
    already expired are skipped, because a gap in monitoring is preferable to an outage.
    High-volume partitions are split across several tasks. ``options`` are passed through to the connector,
    for example ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    """

    spark: SparkSession
    servers: Sequence[str] = ("localhost:9092",)
    start: str = "latest"
    fail_on_data_loss: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, sensor: Sensor) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.reader_options(sensor))
        )

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.save(
            format="kafka", **self.connection_options()
        )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self.connection_options())
        )

    def connection_options(self) -> dict[str, str]:
        """Return the connector options shared by readers and writers."""
        return {"kafka.bootstrap.servers": ",".join(self.servers), **self.options}

    def reader_options(self, sensor: Sensor) -> dict[str, str]:
        """Return the connector options for subscribing to a sensor's topic."""
        return {
            "subscribe": sensor.topic,
            "startingOffsets": self.start,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
            **self.connection_options(),
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka connector records to the message schema used by the jobs."""
    metadata_cols = [
        col(name).alias(f"kafka_{name}")
        for name in ("partition", "offset", "timestamp")
    ]
    return records.select(*metadata_cols, col("value").alias("payload"))


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records with UTF-8 values. The key is omitted to spread them across all partitions."""
    header_cols = ["headers"] if "headers" in messages.columns else []
    return messages.select(
        "topic", col("payload").cast("binary").alias("value"), *header_cols
    )
