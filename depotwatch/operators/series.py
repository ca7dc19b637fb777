"""Ordered per-key scans that avoid processing a whole key in one task.

A window partitioned by warehouse puts all readings of the busiest one into a single task. Here a
key's rows are split into fixed-width buckets and each bucket is scanned independently. A second,
small window then carries state across buckets using one or two rows from each. Its size depends on
the time range of the data, never on how frequently a warehouse reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from depotwatch.config import Settings
from depotwatch.functions.clock import HOUR, SECOND, WEEK, floor_to_multiple, to_micros
from depotwatch.functions.folds import (
    MergeableAggs,
    to_merge_aggs,
    agg_exprs,
    max_agg,
    agg_input_columns,
)
from depotwatch.operators.rows import union_all


def time_bucket_width(spark: SparkSession) -> int:
    """Return a bucket width, in microseconds, that splits a week into at least one bucket per shuffle partition.

    A warehouse with most of a week's rows then overloads no task, whether on a laptop (6 hours) or
    on a cluster with 100,000 partitions (6 seconds). Rows are aggregated per timestamp before they are
    scanned, so even during a burst a bucket has at most one row per microsecond.
    """
    target_width = WEEK / int(spark.conf.get("spark.sql.shuffle.partitions"))
    return to_micros(min(max(target_width, SECOND), 6 * HOUR))


@dataclass(frozen=True)
class BucketedSeries:
    """Rows grouped by ``keys`` and ordered by the integer column ``position``, in buckets of width ``stretch``.

    If ``stretch`` is unset, the position is a time in microseconds and :func:`time_bucket_width` applies.
    """

    keys: Sequence[str]
    position: str
    stretch: int | None = None

    def running(
        self,
        events: DataFrame,
        running_aggs: MergeableAggs,
        own: MergeableAggs | None = None,
        inclusive: bool = True,
    ) -> DataFrame:
        """Return one row per key and position, with ``running_aggs`` over all events up to that position.

        Events at the current position are included if ``inclusive``. The ``own`` aggregates cover only those events.
        """
        bucketed = self._placed(events)
        per_position = bucketed.groupBy(*self.keys, "_stretch", self.position).agg(
            *agg_exprs({**running_aggs, **(own or {})})
        )
        prior_buckets_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_stretch")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Seed each bucket with a row that aggregates all prior buckets. Its position is null, so it sorts first.
        per_bucket = per_position.groupBy(*self.keys, "_stretch").agg(
            *agg_exprs(to_merge_aggs(running_aggs))
        )
        seed_rows = per_bucket.withColumns(
            _aggregate_over_window(running_aggs, prior_buckets_window)
        )
        running_window = self._within_stretch().rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        cumulative = union_all([per_position, seed_rows]).withColumns(
            _aggregate_over_window(running_aggs, running_window)
        )
        return cumulative.filter(col(self.position).isNotNull()).drop("_stretch")

    def as_of(
        self, probes: DataFrame, events: DataFrame, running_aggs: MergeableAggs
    ) -> DataFrame:
        """Add to each probe row ``running_aggs`` over its key's events at or before its position; null if none."""
        join_keys = [*self.keys, self.position]
        probe_positions = probes.select(*join_keys, lit(True).alias("_asked")).dropna()
        combined = union_all(
            [
                events.select(*join_keys, *agg_input_columns(running_aggs)),
                probe_positions,
            ]
        )
        cumulative = self.running(
            combined, to_merge_aggs(running_aggs), own={"_asked": max_agg("_asked")}
        )
        return probes.join(
            cumulative.filter("_asked").drop("_asked"), join_keys, "left"
        )

    def with_previous(self, df: DataFrame, max_offset: int = 1) -> DataFrame:
        """Add the preceding rows as structs ``previous``, ``previous2`` and so on. Positions must be unique."""
        return self._with_neighbours(df, "previous", asc(self.position), max_offset)

    def with_next(self, df: DataFrame, max_offset: int = 1) -> DataFrame:
        """Add the following rows as structs ``next``, ``next2`` and so on. Positions must be unique."""
        return self._with_neighbours(df, "next", desc(self.position), max_offset)

    def runs(
        self,
        df: DataFrame,
        same: str,
        folds: MergeableAggs | None = None,
        max_gap: int | None = None,
        only: Column | bool = True,
    ) -> DataFrame:
        """Return one row per maximal run of consecutive rows with equal ``same`` values, at most ``max_gap`` apart.

        A run has its keys, ``same``, the ``folds`` aggregates, its ``first`` and ``last`` position, and the position
        of the row ``following`` it. Positions must be unique. Runs that fail the ``only`` predicate are filtered
        out, most of them before they are shuffled.
        """
        folds = folds or {}
        position = col(self.position)
        single_row_runs = self._placed(df).select(
            *self.keys,
            "_stretch",
            same,
            position.alias("first"),
            position.alias("last"),
            *agg_input_columns(folds),
        )

        def starts_new_run(window: WindowSpec) -> Column:
            changed = ~col(same).eqNullSafe(lag(same).over(window))
            return (
                changed
                if max_gap is None
                else changed | (col("first") - lag("last").over(window) > max_gap)
            )

        def merge_runs(
            partial_runs: DataFrame,
            scope_col: str,
            is_run_start: Column,
            window: WindowSpec,
            *extra_aggs: Column,
        ) -> DataFrame:
            running_window = window.rowsBetween(Window.unboundedPreceding, 0)
            with_run_ids = partial_runs.withColumn("_opens", is_run_start).withColumn(
                "_run", count_if("_opens").over(running_window)
            )
            return with_run_ids.groupBy(*self.keys, scope_col, "_run", same).agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                max_by("following", "first").alias("following"),
                *agg_exprs(to_merge_aggs(folds)),
                *extra_aggs,
            )

        bucket_window = Window.partitionBy(*self.keys, "_stretch").orderBy("first")
        with_following = single_row_runs.withColumns(
            {
                "following": lead("first").over(bucket_window),
                "_head": lag("first").over(bucket_window).isNull(),
            }
        )
        partial_runs = merge_runs(
            with_following,
            "_stretch",
            starts_new_run(bucket_window),
            bucket_window,
            F.max("_head").alias("_head"),
        )

        # Only a bucket's first and last run can extend into another bucket. They share the null scope of their key.
        is_boundary = col("_head") | col("following").isNull()
        cross_bucket_window = Window.partitionBy(*self.keys, "_scope").orderBy("first")
        candidate_runs = partial_runs.filter(is_boundary | only)
        scoped_runs = candidate_runs.withColumn(
            "_scope", when(~is_boundary, col("_stretch"))
        ).withColumn(
            "following", coalesce("following", lead("first").over(cross_bucket_window))
        )
        merged_runs = merge_runs(
            scoped_runs,
            "_scope",
            ~col("_head") | starts_new_run(cross_bucket_window),
            cross_bucket_window,
        )
        return merged_runs.filter(lit(only)).drop("_scope", "_run")

    def _with_neighbours(
        self, df: DataFrame, prefix: str, order: Column, max_offset: int
    ) -> DataFrame:
        def build_lag_columns(window: WindowSpec) -> list[Column]:
            row = struct(*[column for column in df.columns if column not in self.keys])
            return [
                lag(row, n).over(window).alias(prefix + (str(n) if n > 1 else ""))
                for n in range(1, max_offset + 1)
            ]

        bucket_window = Window.partitionBy(*self.keys, "_stretch").orderBy(order)
        cross_bucket_window = Window.partitionBy(*self.keys).orderBy(order)
        flagged = self._placed(df).withColumns(
            {
                "_head": lag(self.position, max_offset).over(bucket_window).isNull(),
                "_tail": lead(self.position, max_offset).over(bucket_window).isNull(),
            }
        )
        non_head_rows = flagged.select("*", *build_lag_columns(bucket_window)).filter(
            ~col("_head")
        )
        head_rows = (
            flagged.filter(col("_head") | col("_tail"))
            .select("*", *build_lag_columns(cross_bucket_window))
            .filter("_head")
        )
        return non_head_rows.union(head_rows).drop("_stretch", "_head", "_tail")

    def _placed(self, df: DataFrame) -> DataFrame:
        bucket_width = self.stretch or time_bucket_width(df.sparkSession)
        return df.withColumn("_stretch", floor_to_multiple(self.position, bucket_width))

    def _within_stretch(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_stretch").orderBy(
            asc_nulls_first(self.position)
        )


def time_series(settings: Settings, *keys: str) -> BucketedSeries:
    """Return a series grouped by ``keys`` and ordered by ``at``, a time in microseconds."""
    return BucketedSeries(
        keys, "at", to_micros(settings.stretch) if settings.stretch else None
    )


def _aggregate_over_window(
    folds: MergeableAggs, window: WindowSpec
) -> dict[str, Column]:
    return {name: agg.merge(name).over(window) for name, agg in folds.items()}
