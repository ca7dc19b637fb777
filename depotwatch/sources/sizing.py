"""Scale partition counts to keep task size constant as the history tables grow.

A reading takes about ten bytes in Parquet or shuffle files, but dozens of times more in memory during sorting and
aggregation. With a fixed partition count or Spark's default partition size, each task would need gigabytes.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from depotwatch.config import DEFAULTS, Settings
from depotwatch.sources.tables import table_location
from depotwatch.storage.tables import materialize
from depotwatch.streaming.tuning import session_options

STORED_BYTES_PER_TASK = 8 * 2**20

_SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
_SCAN_TASKS = "spark.sql.files.minPartitionNum"


def scale_tasks_to_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> AbstractContextManager[None]:
    """Temporarily run scans and shuffles with at least one task per ``STORED_BYTES_PER_TASK`` of history data."""
    history_bytes = sum(
        table_location(spark, data_dir, f"{sensor.kind}_history").size()
        for sensor in settings.sensors
    )
    min_tasks = -(-history_bytes // STORED_BYTES_PER_TASK)
    parallelism = spark.sparkContext.defaultParallelism
    current_conf = {
        key: int(spark.conf.get(key) or parallelism)
        for key in (_SHUFFLE_TASKS, _SCAN_TASKS)
    }
    if min_tasks <= min(parallelism, *current_conf.values()):
        return session_options(spark, {})
    overrides = {
        key: str(max(num_tasks, min_tasks)) for key, num_tasks in current_conf.items()
    }
    return session_options(
        spark, {**overrides, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def sized_to_history(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result in the shared folder under :func:`scale_tasks_to_history`."""

    @wraps(job)
    def wrapper(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
        with scale_tasks_to_history(spark, data_dir, kwargs.get("settings", DEFAULTS)):
            return materialize(job(spark, data_dir, **kwargs))

    return wrapper
