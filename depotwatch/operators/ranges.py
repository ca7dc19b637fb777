"""Aggregate samples over many long, overlapping time ranges.

A range join costs O(ranges * samples) at a busy warehouse. Instead, the range boundaries split
each key's timeline into numbered segments, and every sample is aggregated once, into its segment.
Segments are rolled up into aligned blocks of 1, 2, 4, ... (a segment tree), and a range reads at
most two blocks per level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    length,
    lit,
    sequence,
    when,
)

from depotwatch.functions.folds import (
    MergeableAggs,
    to_merge_aggs,
    agg_exprs,
    max_agg,
    agg_input_columns,
    total,
)
from depotwatch.operators.rows import skew_safe_join, union_all
from depotwatch.operators.series import BucketedSeries
from depotwatch.storage.tables import materialize

_UNBOUNDED_END = 2**62


def aggregate_ranges(
    series: BucketedSeries,
    ranges: DataFrame,
    id_col: str,
    samples: DataFrame,
    aggs: MergeableAggs,
) -> DataFrame:
    """Compute ``aggs`` for each range over its key's samples; null for a range without samples.

    A range has a unique ``id_col``, the series' keys, a ``start`` (inclusive) and an ``end``
    (exclusive, null if unbounded). Empty ranges and those with a null key are dropped.
    """
    keys = list(series.keys)
    position = series.position
    bounded_ranges = ranges.select(
        id_col, *keys, "start", coalesce("end", lit(_UNBOUNDED_END)).alias("end")
    ).dropna()
    endpoints = bounded_ranges.filter(col("start") < col("end")).select(
        id_col, *keys, explode(array("start", "end")).alias(position)
    )

    boundaries = (
        endpoints.select(*keys, position).distinct().withColumn("_mark", lit(1))
    )
    with_segment_ids = series.running(
        union_all(
            [samples.select(*keys, position, *agg_input_columns(aggs)), boundaries]
        ),
        {"_segment": total("_mark")},
        own={
            **to_merge_aggs(aggs),
            "_cut": max_agg(when(col("_mark") == 1, col(position))),
        },
    )
    by_segment = with_segment_ids.filter(col("_segment").isNotNull()).groupBy(
        *keys, "_segment"
    )
    segments = materialize(
        by_segment.agg(F.max("_cut").alias(position), *agg_exprs(to_merge_aggs(aggs)))
    )

    by_range = endpoints.join(
        segments.select(*keys, position, "_segment"), [*keys, position]
    ).groupBy(id_col, *keys)
    bounds = by_range.agg(
        F.min("_segment").alias("_from"), F.max("_segment").alias("_until")
    )
    blocks = (
        _containing_blocks(segments)
        .groupBy(*keys, "_level", "_block")
        .agg(*agg_exprs(to_merge_aggs(aggs)))
    )
    partial_aggs = skew_safe_join(
        _covering_blocks(bounds), blocks, [*keys, "_level", "_block"]
    )
    return partial_aggs.groupBy(id_col).agg(*agg_exprs(to_merge_aggs(aggs)))


def _containing_blocks(segments: DataFrame) -> DataFrame:
    """Assign each segment to its block at each level. Segments are numbered from 1, so no range needs block 0."""
    return _with_levels(segments, col("_segment")).withColumn(
        "_block", _shift_by_level(col("_segment"))
    )


def _covering_blocks(bounds: DataFrame) -> DataFrame:
    """Return the minimal set of blocks that exactly covers the segments in ``[_from, _until)``."""
    start_block = _shift_by_level(col("_from") - 1) + 1
    end_block = _shift_by_level(col("_until"))
    unpaired_blocks = array(
        when(start_block % 2 == 1, start_block), when(end_block % 2 == 1, end_block - 1)
    )
    levels = _with_levels(bounds, col("_until") - col("_from")).filter(
        start_block < end_block
    )
    return levels.withColumn("_block", explode(unpaired_blocks)).filter(
        col("_block").isNotNull()
    )


def _with_levels(df: DataFrame, size: Column) -> DataFrame:
    return df.withColumn("_level", explode(sequence(lit(0), length(F.bin(size)) - 1)))


def _shift_by_level(number: Column) -> Column:
    return call_function("shiftright", number, col("_level"))
