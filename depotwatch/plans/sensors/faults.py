"""Detection of sensor outages, stuck values and drift. None of these faults triggers a threshold alert by itself."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import (
    HOUR,
    MINUTE,
    floor_to_multiple,
    floor_time,
    to_micros,
)
from depotwatch.functions.folds import MergeableAgg, count_if_agg
from depotwatch.functions.status import is_kind
from depotwatch.operators.medians import lower_median, value_counts
from depotwatch.operators.readings import SENSOR_KEYS, filter_complete, points
from depotwatch.operators.rows import union_all
from depotwatch.operators.series import time_bucket_width, time_series
from depotwatch.operators.sessions import sessionize
from depotwatch.sources.sizing import sized_to_history
from depotwatch.sources.tables import read_history, read_sensor_history
from depotwatch.storage.tables import materialize

# Each time bucket goes to one task. Above this row count (e.g. from a frozen clock), it is worth deduplicating first.
CROWDED_SLOT_ROWS = 250_000


@sized_to_history
def sensor_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    silence: timedelta = HOUR,
    margin: timedelta = MINUTE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find long gaps in each sensor's readings, and distinguish sensor failures from warehouse outages.

    ``other_readings`` counts readings from the warehouse's other sensor during the gap, more than ``margin``
    from either boundary. It is the difference between that sensor's running counts at the two boundaries.
    Readings outside all gaps cancel out of that difference, so they are filtered out before counting.
    """
    readings = filter_complete(read_history(spark, data_dir, settings))
    next_start = lead("started_at").over(
        Window.partitionBy(*SENSOR_KEYS).orderBy("started_at")
    )
    sessions = materialize(
        sessionize(
            readings, SENSOR_KEYS, silence, {"fullest_slot": _max_rows_per_slot()}
        ).withColumn("silent_until", next_start)
    )
    gaps = sessions.select(
        *SENSOR_KEYS, col("ended_at").alias("silent_from"), "silent_until"
    )
    outages = gaps.filter(col("silent_until").isNotNull())

    def build_boundary(time_micros: Column, sign: int) -> Column:
        return struct(time_micros.alias("at"), lit(sign).alias("sign"))

    start_micros = unix_micros("silent_from") + to_micros(margin)
    end_micros = greatest(
        unix_micros("silent_until") - to_micros(margin) - 1, start_micros
    )
    other_kind = when(is_kind(settings.temperature), settings.humidity.kind).otherwise(
        settings.temperature.kind
    )
    boundaries = outages.select(
        struct(*outages.columns).alias("outage"),
        other_kind.alias("kind"),
        "gudang_id",
        inline(array(build_boundary(start_micros, -1), build_boundary(end_micros, 1))),
    )
    spans = outages.select(
        other_kind.alias("kind"),
        "gudang_id",
        start_micros.alias("since"),
        end_micros.alias("until"),
    )
    if not sessions.filter(col("fullest_slot") > CROWDED_SLOT_ROWS).isEmpty():
        readings = readings.dropDuplicates([*SENSOR_KEYS, "event_time"])
    bucket_width = min(
        to_micros(silence), to_micros(settings.stretch) or time_bucket_width(spark)
    )
    outage_readings = _join_readings_to_spans(
        readings, _clip_to_active_periods(spans, sessions), bucket_width
    )
    boundary_counts = time_series(settings, *SENSOR_KEYS).as_of(
        boundaries, points(outage_readings), {"heard": count_if_agg()}
    )
    count_during_outage = F.sum(col("sign") * coalesce("heard", lit(0)))
    return (
        boundary_counts.groupBy("outage")
        .agg(count_during_outage.alias("other_readings"))
        .select("outage.*", "other_readings")
    )


@sized_to_history
def stuck_sensors(
    spark: SparkSession,
    data_dir: str,
    *,
    min_points: int = 10,
    min_duration: timedelta = 3 * HOUR,
    max_gap: timedelta = HOUR,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find sensors that reported the same value for hours, which can mask a real alert."""
    stuck_runs = time_series(settings, *SENSOR_KEYS).runs(
        points(read_history(spark, data_dir, settings)),
        same="reading",
        folds={"points": count_if_agg()},
        max_gap=to_micros(max_gap),
        only=(col("points") >= min_points)
        & (col("last") - col("first") >= to_micros(min_duration)),
    )
    return stuck_runs.select(
        *SENSOR_KEYS,
        timestamp_micros("first").alias("started_at"),
        timestamp_micros("last").alias("ended_at"),
        "reading",
        "points",
    )


def temperature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_hours: int = 24,
    slack: int = 1,
    alarm_above: int = 24,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Detect upward temperature drift by accumulating each hour's excess over the warehouse's initial baseline.

    This is a one-sided CUSUM chart on hourly medians. A cumulative sum floored at zero equals the
    plain running sum minus its running minimum, so no recursion is needed. The windows hold one
    row per hour, regardless of how often a warehouse reports.
    """
    readings = filter_complete(
        read_sensor_history(spark, data_dir, settings.temperature)
    )
    counts = value_counts(
        readings,
        "gudang_id",
        floor_time("event_time", HOUR).alias("hour_start"),
        col("reading").alias("hour_median"),
    )
    hourly_medians = lower_median(counts, ["gudang_id", "hour_start"], "hour_median")

    ordered_window = Window.partitionBy("gudang_id").orderBy("hour_start")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    is_baseline_hour = col("hour_no") <= baseline_hours
    baseline_medians = collect_list(when(is_baseline_hour, col("hour_median"))).over(
        Window.partitionBy("gudang_id")
    )
    cusum_df = (
        hourly_medians.withColumn("hour_no", row_number().over(ordered_window))
        .withColumn(
            "baseline", get(sort_array(baseline_medians), (baseline_hours - 1) // 2)
        )
        .filter(~is_baseline_hour)
        .withColumn(
            "climb",
            F.sum(col("hour_median").cast("bigint") - col("baseline") - slack).over(
                cumulative_window
            ),
        )
        .withColumn(
            "excess",
            col("climb") - least(F.min("climb").over(cumulative_window), lit(0)),
        )
    )
    is_drifting = (col("excess") > alarm_above).alias("drifting")
    return cusum_df.select(
        "gudang_id", "hour_start", "hour_median", "baseline", "excess", is_drifting
    )


def _max_rows_per_slot() -> MergeableAgg:
    """Build an aggregate that counts the rows in each time bucket and takes the maximum count per session."""
    return MergeableAgg(
        lambda counts: coalesce(F.max(counts), count("*")), lit(None).cast("bigint")
    )


def _clip_to_active_periods(spans: DataFrame, sessions: DataFrame) -> DataFrame:
    """Intersect each sensor's ``spans`` with its reporting ``sessions``.

    A bad clock can produce a span of decades. Clipping limits it to the periods in which the sensor has readings.
    """
    active_periods = sessions.select(
        *SENSOR_KEYS,
        unix_micros("started_at").alias("since"),
        unix_micros("ended_at").alias("until"),
    )
    # The intersection of two periods runs from the later start to the earlier end.
    preceding_window = (
        Window.partitionBy(*SENSOR_KEYS)
        .orderBy("since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = union_all([spans, active_periods]).withColumn(
        "reached", F.max("until").over(preceding_window)
    )
    return periods.filter("since <= reached").select(
        *SENSOR_KEYS, "since", least("until", "reached").alias("until")
    )


def _join_readings_to_spans(
    readings: DataFrame, spans: DataFrame, bucket_width: int
) -> DataFrame:
    """Return the readings within each of their sensor's ``spans`` (``since`` to ``until`` in microseconds, inclusive).

    The join key includes a time bucket of ``bucket_width`` microseconds to distribute skewed sensors across tasks.
    """
    event_micros = unix_micros("event_time")
    span_buckets = spans.withColumn(
        "slot",
        explode(
            sequence(
                floor_to_multiple("since", bucket_width), "until", lit(bucket_width)
            )
        ),
    )
    key_conditions = [
        floor_to_multiple(event_micros, bucket_width) == span_buckets["slot"],
        *(readings[key] == span_buckets[key] for key in SENSOR_KEYS),
    ]
    # Never broadcast the buckets: they grow with the history, and Spark's size estimate ignores the explode.
    joined = readings.join(
        span_buckets.hint("merge"),
        [
            *key_conditions,
            event_micros.between(span_buckets["since"], span_buckets["until"]),
        ],
    )
    return joined.select(readings["*"])
