"""Exact medians computed from value counts, to avoid shuffling all of a group's rows into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when

from depotwatch.functions.clock import floor_to_multiple


def value_counts(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count in ``copies``."""
    return df.groupBy(*columns).agg(count("*").alias("copies"))


def with_median(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's median of ``value_col`` to its value counts, averaging the middle values of even-sized groups."""
    cumulative_df = _with_cumulative_counts(counts_df, keys, value_col)
    window = Window.partitionBy(*keys)
    lower = F.min(when(2 * col("_through") >= col("_size"), col(value_col))).over(
        window
    )
    upper = F.min(when(2 * col("_through") > col("_size"), col(value_col))).over(window)
    return cumulative_df.withColumn(
        output_col, (lower.cast("double") + upper) / 2
    ).drop("_through", "_size")


def lower_median(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's value at rank ceil(n/2), for low-cardinality columns such as readings."""
    return (
        _with_cumulative_counts(counts_df, keys, value_col)
        .filter(_contains_rank(_lower_median_rank()))
        .select(*keys, value_col)
    )


def lower_median_in_bins(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, bin_width: int
) -> DataFrame:
    """Return each group's value at rank ceil(n/2), for high-cardinality integer columns.

    A coarse histogram locates the bin that contains the median. Only that bin is then sorted,
    which is at most ``bin_width`` rows per group.
    """
    binned_df = counts_df.withColumn("_bin", floor_to_multiple(value_col, bin_width))
    histogram_df = _with_cumulative_counts(
        binned_df.groupBy(*keys, "_bin").agg(F.sum("copies").alias("copies")),
        keys,
        "_bin",
    )
    rank_in_bin = _lower_median_rank() - (col("_through") - col("copies"))
    median_bins_df = histogram_df.filter(_contains_rank(_lower_median_rank())).select(
        *keys, "_bin", rank_in_bin.alias("_rank")
    )
    candidates_df = binned_df.join(median_bins_df, [*keys, "_bin"])
    return (
        _with_cumulative_counts(candidates_df, [*keys, "_bin"], value_col)
        .filter(_contains_rank(col("_rank")))
        .select(*keys, value_col)
    )


def _with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_count = F.sum("copies").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_count = F.sum("copies").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return counts_df.withColumns({"_through": cumulative_count, "_size": total_count})


def _lower_median_rank() -> Column:
    return shiftright(col("_size") + 1, 1)


def _contains_rank(rank: Column) -> Column:
    return (col("_through") - col("copies") < rank) & (rank <= col("_through"))
