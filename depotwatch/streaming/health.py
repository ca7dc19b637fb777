"""Per-batch metrics table for a job's streaming queries."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from depotwatch.config import Settings
from depotwatch.operators.bundles import ARRIVALS, TURNOVER
from depotwatch.storage.tables import Table
from depotwatch.streaming.job import StreamJob
from depotwatch.streaming.tuning import TRACK_STATE_ROWS_OPTIONS, session_options

HEALTH_SCHEMA = (
    "stream string, batch_id bigint, started_at timestamp, input_rows bigint, rows_per_second double, "
    "duration_ms bigint, watermark timestamp, held_readings bigint, released_readings bigint, late_readings bigint"
)
WRITE_EVERY_SECONDS = 60


def with_reading_metrics(settings: Settings) -> Settings:
    """Return settings that make stream joins count readings before replicating them across time slots and salts."""
    return replace(settings, count_readings=True)


class HealthLog:
    """Persists query progress to the job's ``health`` table, since Spark retains only recent progress reports.

    The job's settings must come from :func:`with_reading_metrics`. A reading counts as held in state until the
    watermark passes it.
    """

    def __init__(self, job: StreamJob) -> None:
        self._job = job
        self.table = Table(job.folder / "health", HEALTH_SCHEMA)
        self._last_batch: dict[str, int] = {}
        self._held: dict[str, tuple[int, int]] = {}
        self._unwritten: list[dict] = []
        self._written_at = time.monotonic()

    def poll(self) -> None:
        """Buffer metrics for the batches completed since the last call, and flush them periodically."""
        for name, query in self._job.queries.items():
            for progress in query.recentProgress:
                if (
                    "addBatch" in progress.durationMs
                    and progress.batchId > self._last_batch.get(name, -1)
                ):
                    self._last_batch[name] = progress.batchId
                    self._unwritten.append(
                        _extract_progress_metrics(name, progress)
                        | self._bundle_figures(name, progress)
                    )
        if time.monotonic() - self._written_at >= WRITE_EVERY_SECONDS:
            self.write()

    def write(self) -> None:
        """Append the buffered metrics to the table."""
        if self._unwritten:
            metrics_df = self._job.folder.spark.createDataFrame(
                pa.Table.from_pylist(self._unwritten)
            )
            self.table.conform(metrics_df).hint("rebalance", "stream").write.mode(
                "append"
            ).parquet(self.table.folder.path)
        self._unwritten, self._written_at = [], time.monotonic()

    def _bundle_figures(
        self, stream_name: str, progress: StreamingQueryProgress
    ) -> dict:
        """Return reading counts for a join with bundled state, where state row counts do not reflect reading counts."""
        if TURNOVER not in progress.observedMetrics:
            return {}
        added_count, evicted_count = (
            count or 0 for count in progress.observedMetrics[TURNOVER]
        )
        [input_count] = progress.observedMetrics.get(ARRIVALS, [0])
        held_count = (
            self._held_after(stream_name, progress.batchId - 1)
            + added_count
            - evicted_count
        )
        self._held[stream_name] = progress.batchId, held_count
        return {
            "held_readings": held_count,
            "released_readings": evicted_count,
            "late_readings": input_count - added_count,
        }

    def _held_after(self, stream_name: str, batch_id: int) -> int:
        """Count the readings in state after a batch. On a cache miss, such as after a restart, read the checkpoint."""
        cached_batch_id, held_count = self._held.get(stream_name, (-1, 0))
        if cached_batch_id == batch_id:
            return held_count
        checkpoint_dir = self._job.folder / "checkpoints" / stream_name
        state_df = checkpoint_dir.spark.read.load(
            checkpoint_dir.path, "statestore", batchId=batch_id
        )
        return state_df.agg(F.sum("value.groupState.held")).first()[0] or 0


@contextmanager
def health_log(job: StreamJob) -> Iterator[HealthLog]:
    """Record health metrics for the queries started within the block, flushing their final batches on exit."""
    log = HealthLog(job)
    try:
        with session_options(job.folder.spark, TRACK_STATE_ROWS_OPTIONS):
            yield log
    finally:
        log.poll()
        log.write()


def _extract_progress_metrics(
    stream_name: str, progress: StreamingQueryProgress
) -> dict:
    dedupe_operators = [
        operator
        for operator in progress.stateOperators
        if operator.operatorName == "dedupe"
    ]
    return {
        "stream": stream_name,
        "batch_id": progress.batchId,
        "started_at": progress.timestamp,
        "input_rows": progress.numInputRows,
        "rows_per_second": float(progress.processedRowsPerSecond),
        "duration_ms": progress.batchDuration,
        "watermark": progress.eventTime.get("watermark"),
        "held_readings": sum(operator.numRowsTotal for operator in dedupe_operators),
        "released_readings": sum(
            operator.numRowsRemoved for operator in dedupe_operators
        ),
        "late_readings": sum(
            operator.numRowsDroppedByWatermark for operator in dedupe_operators
        ),
    }
