"""Cumulative exposure of each lot across its lineage of moves and repacking."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import MINUTE, to_micros
from depotwatch.functions.folds import max_agg, total
from depotwatch.operators.graphs import ancestor_totals
from depotwatch.operators.readings import decode, filter_in_range, points
from depotwatch.operators.rows import union_all
from depotwatch.operators.series import time_series
from depotwatch.sources.tables import (
    read_table,
    read_sensor_history,
    read_sensor_messages,
)
from depotwatch.storage.tables import passing_steps


def lot_chain_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    max_hold: timedelta = 30 * MINUTE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build each lot's release record: time stored, over the limit and unmonitored, summed over it and its ancestors.

    Each temperature is forward-filled until the next reading, for at most ``max_hold``. Storage intervals are capped
    at the latest Kafka timestamp. Interval metrics are the difference of two running totals, which avoids a range
    join against individual readings.
    """
    sensor = settings.temperature
    series = time_series(settings, "gudang_id")
    archived = read_sensor_history(spark, data_dir, sensor)
    messages = read_sensor_messages(spark, data_dir, sensor)
    cutoff = lit(
        union_all([archived, messages])
        .agg(F.max(unix_micros("kafka_timestamp")))
        .first()[0]
    ).cast("bigint")
    readings = points(
        filter_in_range(
            union_all([archived, decode(messages, sensor, settings.sender_zone)]),
            sensor,
        )
    )
    hold_micros = least(col("next.at") - col("at"), lit(to_micros(max_hold))).alias(
        "hold"
    )
    is_hot = (col("reading") > sensor.limit).cast("int").alias("hot")

    start = unix_micros("stored_from")
    sign = col("sign")
    end = greatest(start, least(unix_micros("stored_until"), coalesce(cutoff, start)))
    lots = read_table(spark, data_dir, "stock_lots").withColumn(
        "sign", explode(lit([-1, 1]))
    )
    latest_reading = max_agg(struct("at", "hold", "hot"))
    running_aggs = {
        "held": total("hold"),
        "too_hot": total(expr("hot * hold")),
        "last": latest_reading,
    }
    overshoot = greatest(expr("last.at + last.hold - at"), lit(0))
    metrics = {
        "chain_lots": count_if(sign > 0),
        "stored_micros": F.sum(sign * col("at")),
        "hot_micros": F.sum(
            sign * zeroifnull(col("too_hot") - col("last.hot") * overshoot)
        ),
        "unmonitored_micros": F.sum(
            sign * (col("at") - zeroifnull(col("held") - overshoot))
        ),
    }
    with passing_steps(spark) as materialize_step:
        reading_intervals = materialize_step(
            series.with_next(readings).select("gudang_id", "at", hold_micros, is_hot)
        )
        boundaries = series.as_of(
            lots.withColumn("at", when(sign < 0, start).otherwise(end)),
            reading_intervals,
            running_aggs,
        )
        lot_metrics = (
            boundaries.groupBy("lot_id", "parent_lot_id")
            .agg(*metrics.values())
            .toDF("node", "parent", *metrics)
        )
        return ancestor_totals(lot_metrics, list(metrics)).withColumnRenamed(
            "node", "lot_id"
        )
