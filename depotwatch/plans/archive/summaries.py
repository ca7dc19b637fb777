"""Summary tables for dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    unix_micros,
    when,
)

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import HOUR, floor_time, utc_date
from depotwatch.functions.folds import (
    MergeableAggs,
    to_merge_aggs,
    agg_exprs,
    max_agg,
    min_agg,
    count_if_agg,
    total,
)
from depotwatch.functions.status import exceeds_limit, is_kind
from depotwatch.operators.readings import arrival_bound, filter_complete
from depotwatch.sources.tables import read_history, read_topic_readings
from depotwatch.storage.folders import resolve_job_folder
from depotwatch.storage.tables import (
    MergeTable,
    Table,
    materialize,
    partition_values,
    overwrite_table,
)

DAILY_SCHEMA = (
    "kind string, gudang_id string, event_day date, readings bigint, high_readings bigint, "
    "min_reading int, max_reading int, mean_reading double, sum_reading bigint"
)


def daily_summary_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally upsert a daily summary per sensor, so that late readings update earlier days.

    The history tables are read only for the initial load. Later messages are merged one arrival day at a time.
    Each day's partial aggregates are stored, and replaced if more data has arrived for that day,
    so the job is idempotent and can run at any time.
    """
    folder = resolve_job_folder(spark, out_dir, "daily-summary")
    summary = MergeTable(folder / "daily_summary", DAILY_SCHEMA, "event_day")
    partials = Table(
        folder / "contributions",
        f"{DAILY_SCHEMA}, source string",
        "event_day",
        "source",
    )
    high_water_marks = Table(
        folder / "history_ends", "kind string, kafka_timestamp timestamp"
    )
    keys = ["kind", "gudang_id", "event_day"]
    daily_aggs = {
        "readings": count_if_agg(),
        "high_readings": count_if_agg(exceeds_limit(settings)),
        "min_reading": min_agg("reading"),
        "max_reading": max_agg("reading"),
        "sum_reading": total("reading"),
    }

    def aggregate_daily(
        df: DataFrame, aggs: MergeableAggs, *extra_keys: str
    ) -> DataFrame:
        aggregated = df.groupBy(*keys, *extra_keys).agg(*agg_exprs(aggs))
        return aggregated.withColumn(
            "mean_reading", col("sum_reading") / col("readings")
        )

    def compute_partials(readings: DataFrame, source: Column) -> DataFrame:
        tagged = filter_complete(readings).withColumns(
            {"event_day": utc_date("event_time"), "source": source}
        )
        return materialize(aggregate_daily(tagged, daily_aggs, "source"))

    def upsert_batch(batch: DataFrame, batch_id: str) -> None:
        partials.replace(batch, compact=True)
        affected = partials.read().filter(
            col("event_day").isin(partition_values(batch, "event_day"))
        )
        summary.merge(
            aggregate_daily(affected, to_merge_aggs(daily_aggs)),
            lambda stored, incoming: incoming,
            batch_id,
        )

    def count_readings_by_source(df: DataFrame) -> dict[str, int]:
        return dict(sorted(df.groupBy("source").sum("readings").collect()))

    if not summary.has_merged("history"):
        archived = read_history(spark, data_dir, settings)
        overwrite_table(
            archived.groupBy("kind").agg(
                F.max("kafka_timestamp").alias("kafka_timestamp")
            ),
            high_water_marks.folder,
        )
        upsert_batch(compute_partials(archived, lit("history")), "history")
    is_new = unix_micros("kafka_timestamp") > arrival_bound(
        high_water_marks.read(), F.max, settings
    )
    new_readings = read_topic_readings(spark, data_dir, settings).filter(
        coalesce(is_new, lit(True))
    )
    increments = compute_partials(
        new_readings,
        concat(lit("arrivals-"), utc_date("kafka_timestamp").cast("string")),
    )
    incoming_counts = count_readings_by_source(increments)
    stored_counts = count_readings_by_source(
        partials.read().filter(col("source").isin(list(incoming_counts)))
    )
    for day, count in incoming_counts.items():
        if count >= stored_counts.get(day, 0) and not summary.has_merged(
            f"{day}-{count}"
        ):
            upsert_batch(increments.filter(col("source") == day), f"{day}-{count}")
    return summary.read().drop("sum_reading")


def hourly_summary(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each kind's count, min, max, mean and alert count per warehouse and hour in a single aggregation."""
    aggs = []
    for sensor in settings.sensors:
        value = when(is_kind(sensor), col("reading"))
        aggs += [
            F.count(value).alias(f"{sensor.field}_count"),
            F.min(value).alias(f"{sensor.field}_min"),
            F.max(value).alias(f"{sensor.field}_max"),
            avg(value).alias(f"{sensor.field}_mean"),
            count_if(value > sensor.limit).alias(f"{sensor.field}_alerts"),
        ]
    return (
        filter_complete(readings)
        .groupBy("gudang_id", floor_time("event_time", HOUR).alias("hour_start"))
        .agg(*aggs)
    )


def hourly_climate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the hourly dashboard table of temperature, humidity and alerts for every warehouse."""
    summary = hourly_summary(read_history(spark, data_dir, settings), settings)
    return overwrite_table(
        summary, resolve_job_folder(spark, out_dir, "hourly-climate") / "hourly_climate"
    )
