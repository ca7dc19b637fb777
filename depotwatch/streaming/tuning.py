"""Session options for streaming queries, state stores and file I/O. Deployment settings override these defaults."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

BACKLOG_BYTES_PER_TASK = 16 * 2**20
SKIP_EMPTY_BATCHES_OPTIONS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
TRACK_STATE_ROWS_OPTIONS = {_TRACK_STATE_ROWS_KEY: "true"}

# State format 3 uses one store per join partition instead of four. Tracking row counts costs a read for every write.
_ROCKSDB_STATE_OPTIONS = {
    _STATE_PROVIDER_KEY: f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    _TRACK_STATE_ROWS_KEY: "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_LOCAL_SESSION_MERGE_OPTIONS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
_SLOW_POLLING_OPTIONS = {"spark.sql.streaming.pollingDelay": "250ms"}
_CONCURRENT_WRITER_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def state_options(spark: SparkSession, backlog_bytes: int = 0) -> dict[str, str]:
    """Return options for a stateful stream: RocksDB state per shuffle partition. The checkpoint pins their count.

    Each task sorts its part of a batch, so a large backlog uses a multiple of the session's shuffle partitions.
    """
    options = _filter_unset_options(spark, _LOCAL_SESSION_MERGE_OPTIONS)
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    if (
        scale_factor := -(-backlog_bytes // (num_partitions * BACKLOG_BYTES_PER_TASK))
    ) > 1:
        options[_SHUFFLE_PARTITIONS_KEY] = str(scale_factor * num_partitions)
    return (
        options
        if spark.conf.get(_STATE_PROVIDER_KEY, None)
        else options | _filter_unset_options(spark, _ROCKSDB_STATE_OPTIONS)
    )


def slow_polling(spark: SparkSession) -> AbstractContextManager[None]:
    """Increase the polling delay for streams started in this context, to avoid constant file listing while idle."""
    return session_options(spark, _filter_unset_options(spark, _SLOW_POLLING_OPTIONS))


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers in this context, so tasks that write to few partitions skip the sort."""
    return session_options(
        spark, _filter_unset_options(spark, _CONCURRENT_WRITER_OPTIONS)
    )


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session options, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _filter_unset_options(
    spark: SparkSession, options: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: value
        for name, value in options.items()
        if spark.conf.get(name, None) is None
    }
