"""Idempotent table sinks, so that micro-batches can be safely replayed after a crash."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from depotwatch.functions.folds import (
    MergeableAggs,
    to_merge_aggs,
    agg_exprs,
    agg_input_columns,
)
from depotwatch.storage.tables import PartialAggregateTable, Table
from depotwatch.streaming.job import Feed, StreamJob


def write_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Write a micro-batch to its ``batch_id`` partition. A replay overwrites it; an empty batch writes no files."""
    table.replace(
        df.withColumn("batch_id", lit(batch_id)), compact=len(table.partition_by) > 1
    )


def batch_label(batch_id: int) -> str:
    """Return the label that identifies a micro-batch when it is merged into a table."""
    return f"batch-{batch_id}"


def start_running_totals(
    job: StreamJob,
    feed: Feed,
    keys: Sequence[str],
    aggs: MergeableAggs,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    then: Callable[[DataFrame], None] | None = None,
) -> PartialAggregateTable:
    """Start incrementally aggregating a feed into a table that returns one row of ``aggs`` per key when read.

    The table is the stream's only state. A watermark would drop late readings, and a single clock
    that jumps a year ahead would make it drop everything; a state store without one would grow without
    bound. Here readings count no matter how late they are, and each batch writes only its own partial aggregates.

    ``finish`` adds columns derived from the aggregates, and ``then`` is called with the table after each batch.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*agg_exprs(to_merge_aggs(aggs)))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.add(aggregate(batch), batch_id)
        if then:
            then(table.read())

    projected_df = feed.rows.select(*keys, *agg_input_columns(aggs))
    table = PartialAggregateTable(
        job.folder / feed.name, aggregate(projected_df).schema, aggregate, finish
    )
    job.each_batch(replace(feed, rows=projected_df), upsert)
    return table
