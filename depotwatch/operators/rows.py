"""DataFrame helpers for unions, row replication and skewed joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)

COPIES_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repeat_rows(
    df: DataFrame, count_col: str, piece: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given by its ``count_col``.

    Only counts above ``piece`` are shuffled: they are split into chunks and repartitioned before being exploded.
    """
    chunks = df.filter(col(count_col) > piece).withColumn(
        "_done", explode(sequence(lit(0), col(count_col) - 1, lit(piece)))
    )
    chunk_size = least(col(count_col) - col("_done"), lit(piece))
    repartitioned = (
        chunks.repartition(*chunks.columns)
        .withColumn(count_col, chunk_size)
        .drop("_done")
    )
    combined = df.filter(col(count_col).between(1, piece)).union(repartitioned)
    repeat_expr = explode(array_repeat(lit(True), col(count_col).cast("int")))
    return combined.withColumn("_copy", repeat_expr).drop(count_col, "_copy")


def skew_safe_join(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to an aggregate with one row per key.

    Spark would reuse the aggregate's partitioning for the join, which prevents adaptive query execution
    from splitting skewed partitions. Repartitioning the small side re-enables skew join handling.
    """
    return df.join(agg_df.repartition(xxhash64(*keys)), list(keys), how)
