"""Time-range window aggregates that avoid a self-join.

The number of pairs in a dense warehouse is quadratic in its readings, but most aggregates over them
(count, max, existence) need only one sorted pass. Rows are bucketed by time, each bucket is padded
with the rows within ``reach`` of its boundaries, and a range sum is the difference of two cumulative
sums. Only expanding frames are used, since Spark recomputes a sliding frame for every row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    expr,
    last,
    least,
    lit,
    sequence,
    struct,
    when,
)

from depotwatch.config import Settings
from depotwatch.functions.clock import floor_to_multiple, to_micros
from depotwatch.operators.series import time_bucket_width


@dataclass(frozen=True)
class RangeWindow:
    """A window over rows with the same ``keys`` whose ``at`` (in microseconds) is within ``reach`` of the current row.

    Build columns with the other methods and evaluate them with :meth:`measure`. Pre-aggregate duplicate
    rows into counts, so that a bucket holds a bounded number of rows per timestamp. The bucket width is
    ``stretch`` (derived from the Spark session by default), but at least twice ``reach``.
    """

    keys: Sequence[str]
    reach: timedelta
    stretch: timedelta | None = None

    def measure(self, rows: DataFrame, **columns: Column) -> DataFrame:
        """Add the window ``columns`` to ``rows`` in a single shuffle."""
        at = col("at")
        reach_micros = to_micros(self.reach)
        width = max(
            2 * reach_micros,
            (
                to_micros(self.stretch)
                if self.stretch
                else time_bucket_width(rows.sparkSession)
            ),
        )
        buckets = sequence(
            floor_to_multiple(at - reach_micros, width), at + reach_micros, lit(width)
        )
        windowed = rows.withColumn("_block", explode(buckets)).withColumns(columns)
        return windowed.filter(col("_block") == floor_to_multiple(at, width)).drop(
            "_block"
        )

    def total(self, value: str, within: timedelta | None = None) -> Column:
        """Sum the SQL expression ``value`` over the window, optionally narrowed to ``within``; 0 if empty."""
        if within is not None and within > self.reach:
            raise ValueError("within must not exceed the reach")
        distance = to_micros(self.reach if within is None else within)
        window_prefix = f"partition by {', '.join(self.keys)}, _block order by at range between unbounded preceding and"
        range_end = f"{distance}L following"
        before_start = f"{distance + 1}L preceding"
        return expr(
            " - ".join(
                f"coalesce(sum({value}) over ({window_prefix} {bound}), 0)"
                for bound in (range_end, before_start)
            )
        )

    def latest(self, value: Column, ahead: timedelta = timedelta(0)) -> Column:
        """Return the window's last non-null ``value`` and its ``at``, up to ``ahead`` after the current row."""
        return self._closest(value, asc("at"), to_micros(ahead))

    def soonest(self, value: Column) -> Column:
        """Return the window's first non-null ``value`` and its ``at``, at or after the current row's time."""
        return self._closest(value, desc("at"), 0)

    def _closest(self, value: Column, order: Column, frame_end: int) -> Column:
        candidate = when(value.isNotNull(), struct("at", value.alias("value")))
        nearest = last(candidate, ignorenulls=True).over(
            _expanding_window(self.keys, order, frame_end)
        )
        return when(F.abs(nearest["at"] - col("at")) <= to_micros(self.reach), nearest)


def pairing_window(settings: Settings) -> RangeWindow:
    """Return a window over the same warehouse's rows within the pairing tolerance."""
    return RangeWindow(["gudang_id"], settings.tolerance, settings.stretch)


def with_trailing_min(
    rows: DataFrame,
    keys: Sequence[str],
    lookback: timedelta,
    output_col: str,
    value: Column,
    max_bucket_width: timedelta | None = None,
) -> DataFrame:
    """Add ``output_col``, the minimum ``value`` over ``[at - lookback, at)`` for each row.

    Buckets divide the lookback evenly and are no wider than ``max_bucket_width``. The range then consists of a suffix
    of one bucket, some full buckets, for which only the minimums are needed, and a prefix of the row's own bucket.
    """
    lookback_micros = to_micros(lookback)
    max_width = (
        to_micros(max_bucket_width)
        if max_bucket_width
        else time_bucket_width(rows.sparkSession)
    )
    width = next(
        lookback_micros // num_buckets
        for num_buckets in count(-(-lookback_micros // max_width))
        if lookback_micros % num_buckets == 0
    )
    own_bucket = floor_to_multiple("at", width)
    is_own_bucket = col("_block") == own_bucket
    prefix_min = F.min(when(is_own_bucket, value)).over(
        _expanding_window(keys, asc("at"), -1)
    )
    suffix_min = F.min(when(~is_own_bucket, value)).over(
        _expanding_window(keys, desc("at"), lookback_micros)
    )
    replicated = rows.withColumn(
        "_block", explode(array(own_bucket, own_bucket + lookback_micros))
    )
    boundary_mins = replicated.withColumn(
        output_col, least(prefix_min, suffix_min)
    ).filter(is_own_bucket)
    if width == lookback_micros:
        return boundary_mins.drop("_block")
    full_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rangeBetween(width - lookback_micros, -width)
    )
    bucket_mins = rows.groupBy(*keys, own_bucket.alias("_block")).agg(
        F.min(value).alias("_least")
    )
    joined = boundary_mins.join(
        bucket_mins.withColumn("_least", F.min("_least").over(full_buckets_window)),
        [*keys, "_block"],
    )
    return joined.select(*rows.columns, least(output_col, "_least").alias(output_col))


def _expanding_window(keys: Sequence[str], order: Column, frame_end: int) -> WindowSpec:
    return (
        Window.partitionBy(*keys, "_block")
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, frame_end)
    )
