"""Group events into sessions separated by an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from depotwatch.functions.clock import floor_time, to_micros, micros_between
from depotwatch.functions.folds import (
    MergeableAggs,
    to_merge_aggs,
    agg_exprs,
    max_agg,
    min_agg,
)


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    aggs: MergeableAggs | None = None,
    span: tuple[str, str] = ("event_time", "event_time"),
) -> DataFrame:
    """Return one row per session with its keys, ``started_at``, ``ended_at`` and ``aggs``.

    A row belongs to the preceding session if it is at most ``gap`` later. ``span`` names the start and
    end columns, so existing sessions can be passed in again to be extended or merged.

    Rows that start in the same bucket of width ``gap`` always share a session, so they are pre-aggregated
    before the shuffle. The window then sees one row per bucket, even for a hot key.
    """
    aggs = {
        "started_at": min_agg(span[0]),
        "ended_at": max_agg(span[1]),
        **(aggs or {}),
    }
    buckets = df.groupBy(*keys, floor_time(span[0], gap).alias("_slot")).agg(
        *agg_exprs(aggs)
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_session_ids = buckets.withColumn(
        "_opens", micros_between(previous_end, "started_at") > to_micros(gap)
    ).withColumn(
        "_session",
        count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return (
        with_session_ids.groupBy(*keys, "_session")
        .agg(*agg_exprs(to_merge_aggs(aggs)))
        .drop("_session")
    )
