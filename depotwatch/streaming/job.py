"""Lifecycle management for a group of streaming queries that start, fail and stop as a unit."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from depotwatch.config import DEFAULTS, Sensor, Settings
from depotwatch.functions.clock import format_interval, utc_date
from depotwatch.operators.readings import decode
from depotwatch.operators.rows import union_all
from depotwatch.sources.tables import get_topic_size_bytes
from depotwatch.sources.topics import TableTopics, TopicSource
from depotwatch.storage.folders import Folder, resolve_job_folder
from depotwatch.storage.tables import Table
from depotwatch.streaming.layout import resolve_state_layout
from depotwatch.streaming.tuning import session_options, state_options, unsorted_writes

Source = TopicSource | str


@dataclass(frozen=True)
class Feed:
    """A named streaming DataFrame.

    In live mode, ``every`` is the trigger interval; if unset, a micro-batch runs as soon as data arrives.
    A ``stateful`` feed uses Spark's state store.
    """

    name: str
    rows: DataFrame
    every: timedelta | None = None
    stateful: bool = False


class StreamJob:
    """A context manager for streaming queries. All queries started within the block are stopped on exit.

    Tables are written to ``folder/NAME`` and checkpoints to ``folder/checkpoints/NAME``, so a job restarted with
    the same folder resumes. A ``live`` job uses processing-time triggers and runs until stopped; otherwise it
    processes the available data and terminates. State partitioning is sized from the topic tables that the job
    reads, or from those in the ``backlog`` folder if they will be replayed into its source.
    """

    def __init__(
        self,
        folder: Folder,
        source: Source,
        settings: Settings = DEFAULTS,
        live: bool = False,
        backlog: str | None = None,
    ) -> None:
        self.folder = folder
        self.topics = (
            source
            if hasattr(source, "subscribe")
            else TableTopics(folder.spark, str(source))
        )
        self.settings = settings
        self.live = live
        self.queries: dict[str, StreamingQuery] = {}
        self._backlog = (
            self.topics.data_dir if isinstance(self.topics, TableTopics) else backlog
        )
        self._started: dict[str, tuple[Feed, DataStreamWriter]] = {}
        self._cleanup = ExitStack()

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, *exc_info) -> None:
        self._cleanup.close()

    @cached_property
    def join_settings(self) -> Settings:
        """Stream join settings that match the checkpointed state layout, so a resumed join finds its state."""
        return resolve_state_layout(
            self.folder / "checkpoints", self.settings, self.live
        )

    def readings(self, *sensors: Sensor) -> DataFrame:
        """Return a single stream of decoded messages from ``sensors``, defaulting to both sensors."""
        time_zone = self.settings.sender_zone
        return union_all(
            decode(self.topics.subscribe(sensor), sensor, time_zone)
            for sensor in sensors or self.settings.sensors
        )

    def start(self, feed: Feed, writer: DataStreamWriter) -> None:
        """Start ``writer`` with the feed's query name, checkpoint location and trigger."""
        if not self.live:
            writer = writer.trigger(availableNow=True)
        elif feed.every:
            writer = writer.trigger(processingTime=format_interval(feed.every))
        with session_options(
            self.folder.spark, self._state_options() if feed.stateful else {}
        ):
            self.queries[feed.name] = writer.start(
                outputMode="append",
                queryName=f"{feed.name}_{uuid.uuid4().hex[:8]}",
                checkpointLocation=(self.folder / "checkpoints" / feed.name).path,
            )
        self._started[feed.name] = feed, writer
        self._cleanup.callback(self.queries[feed.name].stop)

    def append(self, feed: Feed, target: Folder | None = None) -> Table:
        """Start an exactly-once file sink that appends to ``target``, or by default to a table named after the feed.

        The table is partitioned by write date, so an empty batch produces no files.
        """
        # The file sink re-reads this option for every batch, so it must stay set for the lifetime of the job.
        self._cleanup.enter_context(unsorted_writes(self.folder.spark))
        table = Table(target or self.folder / feed.name, feed.rows.schema)
        writer = feed.rows.withColumn(
            "written_on", utc_date(current_timestamp())
        ).writeStream
        self.start(
            feed,
            writer.format("parquet")
            .partitionBy("written_on")
            .option("path", table.folder.path),
        )
        return table

    def each_batch(
        self, feed: Feed, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Start a query that calls ``process_batch(batch_df, batch_id)``. The last batch is replayed after a crash."""
        self.start(feed, feed.rows.writeStream.foreachBatch(process_batch))

    def wait(self, meanwhile: Callable[[], None] = lambda: None) -> None:
        """Block until all queries terminate, raising as soon as any of them fails."""
        while active_queries := self._running():
            active_queries[0].awaitTermination(1)
            meanwhile()

    def catch_up(self) -> None:
        """Block until every query has processed all available data. Non-live queries are restarted for one more run."""
        if self.live:
            for query in self._running():
                query.processAllAvailable()
            return
        self.wait()
        for feed, writer in list(self._started.values()):
            self.start(feed, writer)
        self.wait()

    def _state_options(self) -> dict[str, str]:
        spark = self.folder.spark
        return state_options(
            spark,
            (
                get_topic_size_bytes(spark, self._backlog, self.settings)
                if self._backlog
                else 0
            ),
        )

    def _running(self) -> list[StreamingQuery]:
        active_queries = [query for query in self.queries.values() if query.isActive]
        for query in self.queries.values():
            if error := query.exception():
                raise error
        return active_queries


def create_stream_job(
    spark: SparkSession,
    name: str,
    source: Source,
    out_dir: str | None,
    settings: Settings,
    live: bool,
) -> StreamJob:
    """Create a job that writes to ``out_dir``, or to a unique folder prefixed with ``name``."""
    return StreamJob(resolve_job_folder(spark, out_dir, name), source, settings, live)
