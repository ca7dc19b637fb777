"""Stock lots and the sensor readings taken during their storage intervals."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, struct, unix_micros, when

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.folds import (
    MergeableAggs,
    max_agg,
    min_agg,
    count_if_agg,
    total,
)
from depotwatch.functions.status import is_alert, is_kind
from depotwatch.operators.graphs import nearest_marked_ancestor
from depotwatch.operators.ranges import aggregate_ranges
from depotwatch.operators.readings import filter_complete, threshold_alerts
from depotwatch.operators.rows import skew_safe_join
from depotwatch.operators.series import time_series
from depotwatch.plans.status.incidents import summarize_critical_pairs
from depotwatch.sources.tables import read_history, read_table, table_location
from depotwatch.sources.topics import TopicSource
from depotwatch.storage.tables import Table, cached, materialize
from depotwatch.streaming.job import Feed, create_stream_job
from depotwatch.streaming.sinks import write_batch

AT_RISK_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, gudang_id string, suhu int, event_time timestamp, region_name string, "
    "lots bigint, units bigint, medicine_units bigint, batch_id bigint"
)


def aggregate_over_stays(
    lots: DataFrame,
    samples: DataFrame,
    aggs: MergeableAggs,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add ``aggs`` over the warehouse's samples with ``event_time`` in each lot's storage interval; null if none match."""
    intervals = lots.select(
        "lot_id",
        "gudang_id",
        unix_micros("stored_from").alias("start"),
        unix_micros("stored_until").alias("end"),
    )
    events = samples.withColumn("at", unix_micros("event_time"))
    return lots.join(
        aggregate_ranges(
            time_series(settings, "gudang_id"), intervals, "lot_id", events, aggs
        ),
        "lot_id",
        "left",
    )


def lot_exposure(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the temperature and humidity readings taken while each lot was in storage."""
    aggs = {}
    for sensor in settings.sensors:
        aggs[f"{sensor.field}_count"] = count_if_agg(is_kind(sensor))
        aggs[f"{sensor.field}_alerts"] = count_if_agg(is_alert(sensor))
        aggs[f"peak_{sensor.field}"] = max_agg(when(is_kind(sensor), col("reading")))
    lots = read_table(spark, data_dir, "stock_lots")
    exposure = aggregate_over_stays(
        lots, filter_complete(read_history(spark, data_dir, settings)), aggs, settings
    )
    return exposure.select("lot_id", *aggs).fillna(
        0, [name for name in aggs if not name.startswith("peak_")]
    )


def lot_recall_trace(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the lots in storage during a critical event, and all descendant lots moved or repacked from them."""
    lots = read_table(spark, data_dir, "stock_lots")
    critical_events = summarize_critical_pairs(
        read_history(spark, data_dir, settings), settings
    ).filter("pairs > 0")
    # Negate the timestamps so the as-of join looks forward, matching events at or after stored_from.
    with_next_event = time_series(settings, "gudang_id").as_of(
        lots.withColumn("at", -unix_micros("stored_from")),
        critical_events.withColumn("at", -unix_micros("event_time")),
        {"exposed_at": min_agg("event_time")},
    )
    is_in_storage = col("stored_until").isNull() | (
        col("exposed_at") < col("stored_until")
    )
    exposures = materialize(
        with_next_event.select(
            "lot_id",
            "parent_lot_id",
            when(is_in_storage, col("exposed_at")).alias("exposed_at"),
        )
    )
    is_exposed = col("exposed_at").isNotNull()
    lineage = exposures.select("lot_id", "parent_lot_id", is_exposed).toDF(
        "node", "parent", "marked"
    )
    affected_lots = nearest_marked_ancestor(lineage)
    source_lots = exposures.filter(is_exposed).select(
        col("lot_id").alias("ancestor"), "exposed_at"
    )
    return affected_lots.join(source_lots, "ancestor").select(
        col("node").alias("lot_id"),
        col("ancestor").alias("source_lot_id"),
        col("hops").cast("int"),
        "exposed_at",
    )


def build_stock_intervals(lots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each warehouse's ``lots``, ``units`` and ``medicine_units`` per ``[at, until)`` interval between changes.

    Stock is a running sum of inbound and outbound movements, which avoids joining alerts to individual lots.
    """
    valid_lots = lots.filter(
        "gudang_id is not null and (stored_until is null or stored_until > stored_from)"
    )
    sign = col("sign")
    movement_time = when(sign > 0, col("stored_from")).otherwise(col("stored_until"))
    movements = valid_lots.withColumn("sign", explode(lit([1, -1]))).withColumn(
        "at", unix_micros(movement_time)
    )
    units_delta = sign * col("units").cast("bigint")
    stock_aggs = {
        "lots": total(sign),
        "units": total(units_delta),
        "medicine_units": total(when(col("goods_class") == "medicine", units_delta)),
    }
    series = time_series(settings, "gudang_id")
    intervals = series.with_next(
        series.running(movements.filter(col("at").isNotNull()), stock_aggs)
    )
    return intervals.withColumn("until", col("next.at")).drop("next")


def with_stock(
    alerts: DataFrame, stock_intervals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add warehouse stock levels from :func:`build_stock_intervals` as of each alert's event time, defaulting to 0."""
    stock_cols = ["lots", "units", "medicine_units"]
    events = alerts.withColumn("at", unix_micros("event_time"))
    enriched = time_series(settings, "gudang_id").as_of(
        events, stock_intervals, {"step": max_agg(struct("at", *stock_cols))}
    )
    return enriched.select(
        *alerts.columns, *[f"step.{name}" for name in stock_cols]
    ).fillna(0, stock_cols)


def stream_goods_at_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topics: TopicSource | None = None,
    live: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Enrich each temperature alert with its region and the stock levels at event time, so responders can prioritise.

    Stock intervals are cached and recomputed only when the lots table changes size. Each micro-batch reads only the
    intervals that overlap its event-time range.
    """
    job = create_stream_job(
        spark, "goods-at-risk", topics or data_dir, out_dir, settings, live
    )
    table = Table(job.folder / "goods_at_risk", AT_RISK_SCHEMA, "batch_id")

    @lru_cache(maxsize=1)
    def load_stock_intervals(version: int) -> DataFrame:
        intervals = build_stock_intervals(
            read_table(spark, data_dir, "stock_lots"), settings
        )
        return materialize(intervals.sortWithinPartitions("until"))

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        regions = read_table(spark, data_dir, "warehouses").select(
            "gudang_id", "region_name"
        )
        with cached(batch):
            min_time, max_time = batch.agg(
                *[agg_fn(unix_micros("event_time")) for agg_fn in (F.min, F.max)]
            ).first()
            intervals = load_stock_intervals(
                table_location(spark, data_dir, "stock_lots").size()
            )
            overlapping = intervals.filter(
                (col("at") <= max_time) & (isnull("until") | (col("until") > min_time))
            )
            intervals = skew_safe_join(
                overlapping,
                batch.select("gudang_id").distinct(),
                ["gudang_id"],
                "left_semi",
            )
            write_batch(
                table,
                with_stock(batch, intervals, settings).join(
                    regions, "gudang_id", "left"
                ),
                batch_id,
            )

    with job:
        sensor = settings.temperature
        alerts = threshold_alerts(job.readings(sensor), sensor).select(
            "kafka_partition",
            "kafka_offset",
            "gudang_id",
            col("reading").alias("suhu"),
            "event_time",
        )
        job.each_batch(Feed("goods_at_risk", alerts, sensor.trigger), enrich_batch)
        job.wait()
    return table.read().drop("batch_id")
