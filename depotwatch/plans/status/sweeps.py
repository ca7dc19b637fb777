"""Backtests of alternative tolerances and thresholds, computed without materializing pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    when,
)

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import SECOND, to_micros
from depotwatch.functions.folds import total
from depotwatch.functions.status import is_alert, is_kind
from depotwatch.operators.nearby import RangeWindow, pairing_window
from depotwatch.operators.readings import aggregate_by_instant
from depotwatch.operators.rows import union_all
from depotwatch.operators.series import time_bucket_width, time_series
from depotwatch.sources.tables import read_history

CANDIDATE_TOLERANCE_SECONDS = (1, 2, 5, 10, 30, 60, 600)
CANDIDATE_TEMPERATURE_LIMITS = range(75, 91)
CANDIDATE_HUMIDITY_LIMITS = range(60, 81)

_MATCH_COUNT_COLUMNS = ("temperatures", "humidities", "damp")


def tolerance_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance_seconds: Sequence[int] = CANDIDATE_TOLERANCE_SECONDS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the pairs and matched readings for each candidate join tolerance, to help choose one.

    Candidates whose window fits in a time bucket share one pass. Wider ones use running sums to avoid larger buckets.
    """
    temperature, humidity = settings.sensors
    counts = aggregate_by_instant(
        read_history(spark, data_dir, settings),
        temperatures=count_if(is_kind(temperature)),
        hot=count_if(is_alert(temperature)),
        humidities=count_if(is_kind(humidity)),
        damp=count_if(is_alert(humidity)),
    )
    bucket_width = to_micros(settings.stretch) or time_bucket_width(spark)
    short_tolerances = [
        seconds
        for seconds in tolerance_seconds
        if 2 * to_micros(seconds * SECOND) <= bucket_width
    ]
    metric_dfs = [
        _aggregate_tolerance_metrics(
            _count_with_running_sums(counts, seconds, settings), [seconds]
        )
        for seconds in tolerance_seconds
        if seconds not in short_tolerances
    ]
    if short_tolerances:
        window = RangeWindow(
            ["gudang_id"], max(short_tolerances) * SECOND, settings.stretch
        )
        window_aggs = {
            f"{name}_{seconds}": window.total(name, within=seconds * SECOND)
            for seconds in short_tolerances
            for name in _MATCH_COUNT_COLUMNS
        }
        metric_dfs.append(
            _aggregate_tolerance_metrics(
                window.measure(counts, **window_aggs), short_tolerances
            )
        )
    return union_all(metric_dfs)


def _count_with_running_sums(
    counts: DataFrame, seconds: int, settings: Settings
) -> DataFrame:
    """Count the readings within ``seconds`` of each timestamp using running sums.

    Each timestamp's counts are added at the start of its tolerance window and subtracted just after the end.
    """
    tolerance_micros = to_micros(seconds * SECOND)
    sign = col("sign")
    time_offset = (
        when(sign > 0, -tolerance_micros)
        .when(sign < 0, tolerance_micros + 1)
        .otherwise(0)
    )
    deltas = counts.withColumn("sign", explode(lit([1, 0, -1]))).withColumn(
        "at", col("at") + time_offset
    )
    running_aggs = {
        f"{name}_{seconds}": total(sign * col(name)) for name in _MATCH_COUNT_COLUMNS
    }
    instant_aggs = {
        name: total(when(sign == 0, col(name)))
        for name in (*_MATCH_COUNT_COLUMNS, "hot")
    }
    return time_series(settings, "gudang_id").running(
        deltas, running_aggs, instant_aggs
    )


def _aggregate_tolerance_metrics(
    windowed: DataFrame, tolerance_seconds: Sequence[int]
) -> DataFrame:
    metric_structs = [expr(f"""struct(
            {seconds} as tolerance_seconds,
            coalesce(sum(temperatures * humidities_{seconds}), 0) as pairs,
            coalesce(sum(hot * damp_{seconds}), 0) as critical_pairs,
            coalesce(sum(if(humidities_{seconds} > 0, temperatures, 0)), 0) as paired_temperature,
            coalesce(sum(if(temperatures_{seconds} > 0, humidities, 0)), 0) as paired_humidity
        )""") for seconds in tolerance_seconds]
    return windowed.agg(array(*metric_structs).alias("candidates")).select(
        inline("candidates")
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    temperature_limits: Sequence[int] = CANDIDATE_TEMPERATURE_LIMITS,
    humidity_limits: Sequence[int] = CANDIDATE_HUMIDITY_LIMITS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the alerts, critical pairs and critical warehouses for every combination of candidate thresholds."""
    temperature, humidity = (
        when(is_kind(sensor), col("reading")) for sensor in settings.sensors
    )
    readings = read_history(spark, data_dir, settings).withColumns(
        {"suhu": temperature, "kelembaban": humidity}
    )

    def count_alerts_by_limit(
        value_col: str, limits: Sequence[int], count_col: str
    ) -> Column:
        counts = [
            expr(
                f"struct({limit} as {value_col}_limit, count_if({value_col} > {limit}) as {count_col})"
            )
            for limit in limits
        ]
        return array(*counts).alias(value_col)

    alert_counts = readings.agg(
        count_alerts_by_limit("suhu", temperature_limits, "temperature_alerts"),
        count_alerts_by_limit("kelembaban", humidity_limits, "humidity_alerts"),
    )
    grid = (
        alert_counts.select(inline("suhu"), "kelembaban")
        .select("*", inline("kelembaban"))
        .drop("kelembaban")
    )
    critical_counts = _count_critical_by_limits(
        readings, temperature_limits, humidity_limits, settings
    )
    return grid.join(
        critical_counts, ["suhu_limit", "kelembaban_limit"], "left"
    ).fillna(0)


def _count_critical_by_limits(
    readings: DataFrame,
    temperature_limits: Sequence[int],
    humidity_limits: Sequence[int],
    settings: Settings,
) -> DataFrame:
    """Count the critical pairs and warehouses for each combination of limits.

    Humidity limits are kept as columns and unpivoted only after aggregation has reduced the data.
    """
    limits_by_column = {f"above_{i}": limit for i, limit in enumerate(humidity_limits)}
    temperature = col("suhu")
    humidity = col("kelembaban")
    high_readings = readings.filter(
        (temperature > min(temperature_limits)) | (humidity > min(humidity_limits))
    )
    window = pairing_window(settings)
    windowed = window.measure(
        aggregate_by_instant(high_readings, "suhu", "kelembaban", copies=count("*")),
        **{
            name: window.total(f"if(kelembaban > {limit}, copies, 0)")
            for name, limit in limits_by_column.items()
        },
    )
    by_temperature = windowed.filter(temperature.isNotNull()).groupBy(
        "gudang_id", "suhu"
    )
    pair_counts = by_temperature.agg(
        *[expr(f"sum(copies * {name}) as {name}") for name in limits_by_column]
    )
    above_limit = pair_counts.withColumn(
        "suhu_limit", explode(lit(list(temperature_limits)))
    ).filter("suhu > suhu_limit")
    by_warehouse = (
        above_limit.groupBy("gudang_id", "suhu_limit")
        .sum(*limits_by_column)
        .toDF("gudang_id", "suhu_limit", *limits_by_column)
    )
    metric_structs = [expr(f"""struct(
            {limit} as kelembaban_limit, sum({name}) as critical_pairs, count_if({name} > 0) as critical_warehouses
        )""") for name, limit in limits_by_column.items()]
    by_limit = by_warehouse.groupBy("suhu_limit").agg(
        array(*metric_structs).alias("cells")
    )
    return by_limit.select("suhu_limit", inline("cells"))
