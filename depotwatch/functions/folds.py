"""Mergeable aggregates, which allow skewed groups to be split up and aggregated in stages."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


class MergeableAgg(NamedTuple):
    """An aggregate whose ``merge`` function both aggregates ``value`` over rows and combines partial results."""

    merge: Callable[[Column | str], Column]
    value: Column


MergeableAggs = Mapping[str, MergeableAgg]


def total(column: Column | str) -> MergeableAgg:
    """Return a mergeable sum of ``column``."""
    return MergeableAgg(F.sum, _to_column(column))


def count_if_agg(condition: Column | bool = True) -> MergeableAgg:
    """Return a mergeable count of the rows that satisfy ``condition``."""
    return MergeableAgg(F.sum, when(lit(condition), 1).otherwise(0))


def min_agg(column: Column | str) -> MergeableAgg:
    """Return a mergeable minimum of ``column``."""
    return MergeableAgg(F.min, _to_column(column))


def max_agg(column: Column | str) -> MergeableAgg:
    """Return a mergeable maximum of ``column``."""
    return MergeableAgg(F.max, _to_column(column))


def agg_input_columns(aggs: MergeableAggs) -> list[Column]:
    """Return each aggregate's input expression, aliased to the aggregate's name."""
    return [agg.value.alias(name) for name, agg in aggs.items()]


def agg_exprs(aggs: MergeableAggs) -> list[Column]:
    """Build the aliased aggregate expressions to pass to ``.agg()``."""
    return [agg.merge(agg.value).alias(name) for name, agg in aggs.items()]


def to_merge_aggs(aggs: MergeableAggs) -> dict[str, MergeableAgg]:
    """Return the aggregates that merge the partial results of ``aggs``."""
    return {name: MergeableAgg(agg.merge, col(name)) for name, agg in aggs.items()}


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
