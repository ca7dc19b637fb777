"""A file-based substitute for a message broker, backed by Parquet."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.streaming import DataStreamWriter

from depotwatch.config import Sensor
from depotwatch.sources.tables import MESSAGE_SCHEMA
from depotwatch.storage.folders import Folder
from depotwatch.streaming.tuning import unsorted_writes

MESSAGES_PER_FILE = 50_000

_SCHEMA = f"{MESSAGE_SCHEMA}, headers array<struct<key: string, value: binary>>, delivery string, topic string"
_MESSAGE_COLUMNS = ("kafka_partition", "kafka_offset", "kafka_timestamp", "payload")


class FolderTopics:
    """Topics stored as ``delivery=LABEL/topic=NAME/*.parquet``.

    Each delivery (a batch of messages) is staged and then moved into place, so it becomes visible
    atomically across all topics. With ``start="latest"``, subscribers skip the deliveries that exist
    at the time of the first subscription.
    """

    def __init__(self, folder: Folder, start: str = "earliest") -> None:
        if start not in ("earliest", "latest"):
            raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
        self.folder = folder.create()
        self.start = start

    def subscribe(self, sensor: Sensor) -> DataFrame:
        return self._stream.filter(col("topic") == sensor.topic).select(
            *_MESSAGE_COLUMNS
        )

    def read(self) -> DataFrame:
        """Read all messages delivered so far, including their ``topic`` and ``headers``."""
        return (
            self.folder.spark.read.schema(_SCHEMA)
            .parquet(self.folder.path)
            .drop("delivery")
        )

    def deliveries(self) -> list[str]:
        """List the labels of the existing deliveries."""
        return [
            name.removeprefix("delivery=")
            for name in self.folder.names()
            if name.startswith("delivery=")
        ]

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish messages as one delivery with its own ``kafka_partition``. Idempotent per ``label``."""
        with_metadata_df = messages.withColumns(
            {
                "kafka_partition": lit(len(self.deliveries())),
                "kafka_offset": monotonically_increasing_id(),
                "kafka_timestamp": current_timestamp(),
                "payload": col("payload").cast("binary"),
            }
        )
        self.deliver(with_metadata_df, label or uuid.uuid4().hex)

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            label = f"{query_id}-{batch_id}"
            if self._delivery(label).exists():
                # A stateful query only commits state when the batch is evaluated, so evaluate replayed batches too.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.publish(batch_df, label)

        return messages.writeStream.foreachBatch(publish_batch)

    def deliver(self, messages: DataFrame, label: str) -> None:
        """Write messages that already have a partition, offset and arrival time. Idempotent per ``label``."""
        if not self._delivery(label).exists():
            with (self.folder / "_incoming").scratch("delivery") as staging_dir:
                _select_message_columns(messages).write.partitionBy("topic").parquet(
                    staging_dir.path
                )
                if any(name.startswith("topic=") for name in staging_dir.names()):
                    staging_dir.move_to(self._delivery(label))

    def deliver_in_turn(self, messages: DataFrame, batch_col: Column) -> Iterator[int]:
        """Partition ``messages`` by the integer ``batch_col`` in one pass, then deliver one batch per iteration.

        There is no shuffle: each task writes separate files for every batch number in its input.
        """
        with (self.folder / "_incoming").scratch("turns") as staging_dir:
            writer = _select_message_columns(
                messages, batch_col.alias("turn")
            ).write.partitionBy("turn", "topic")
            # Cap file size so several tasks can decode each topic's batch. Messages rarely repeat, so skip dictionaries.
            options = {
                "maxRecordsPerFile": MESSAGES_PER_FILE,
                "parquet.enable.dictionary": False,
            }
            with unsorted_writes(self.folder.spark):
                writer.options(**options).parquet(staging_dir.path)
            for batch_number in sorted(
                int(name[5:])
                for name in staging_dir.names()
                if name.startswith("turn=")
            ):
                if not self._delivery(f"turn{batch_number}").exists():
                    (staging_dir / f"turn={batch_number}").move_to(
                        self._delivery(f"turn{batch_number}")
                    )
                yield batch_number

    @cached_property
    def _stream(self) -> DataFrame:
        # All topics share one source, so a query over two topics receives a delivery in a single micro-batch.
        # Files that expired before they were read are skipped, like expired Kafka offsets.
        reader = self.folder.spark.readStream.schema(_SCHEMA).option(
            "ignoreMissingFiles", "true"
        )
        skipped_labels = self.deliveries() if self.start == "latest" else []
        return reader.parquet(self.folder.path).filter(
            ~col("delivery").isin(skipped_labels)
        )

    def _delivery(self, label: str) -> Folder:
        return self.folder / f"delivery={label}"


def _select_message_columns(messages: DataFrame, *extra_cols: Column) -> DataFrame:
    header_cols = ["headers"] if "headers" in messages.columns else []
    return messages.select(*_MESSAGE_COLUMNS, *header_cols, "topic", *extra_cols)
