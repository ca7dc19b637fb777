"""Order-dependent alarm rules over a sensor's time series (``kind, gudang_id, at, reading``)."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, greatest, lag, when

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import to_micros
from depotwatch.functions.folds import max_agg, count_if_agg
from depotwatch.operators.graphs import find_reachable_nodes
from depotwatch.operators.readings import SENSOR_KEYS
from depotwatch.operators.series import time_series
from depotwatch.storage.tables import MaterializeFn, materialize

RAISED, CLEARED = "raised", "cleared"


def throttle_alerts(
    alerts_df: DataFrame,
    cooldown: timedelta,
    settings: Settings = DEFAULTS,
    materialize_fn: MaterializeFn = materialize,
) -> DataFrame:
    """Emit each sensor's first alert, then each alert at least ``cooldown`` after the last one emitted.

    ``held_back`` counts the alerts suppressed since the previous emitted alert. Each decision depends on the previous
    one, but no task receives all of a sensor's alerts: each alert is linked to its successor using time buckets.
    """
    keys = list(SENSOR_KEYS)
    emitted_df = _throttle_by_chaining(
        alerts_df, to_micros(cooldown), settings, materialize_fn
    )
    previous_number = lag("number", default=0).over(
        Window.partitionBy(*keys).orderBy("at")
    )
    return emitted_df.withColumn("held_back", col("number") - previous_number - 1).drop(
        "number"
    )


def with_alarm_signals(
    points_df: DataFrame, streak: int, clear_at: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add a ``signal`` column: raised after ``streak`` consecutive high readings, cleared at or below ``clear_at``.

    A signal depends only on the current point and the ``streak - 1`` before it. The alarm changes state whenever a
    signal differs from the previous one.
    """
    limit = settings.temperature.limit
    if streak < 1 or clear_at > limit:
        raise ValueError(
            "streak must be at least 1, and clear_at must not be above the temperature limit"
        )
    lagged_df = (
        time_series(settings, *SENSOR_KEYS).with_previous(points_df, streak - 1)
        if streak > 1
        else points_df
    )
    lag_conditions = [
        col(name)["reading"] > limit
        for name in lagged_df.columns
        if name not in points_df.columns
    ]
    all_above_limit = reduce(
        lambda left, right: left & right, lag_conditions, col("reading") > limit
    )
    signal = when(all_above_limit, RAISED).when(col("reading") <= clear_at, CLEARED)
    return lagged_df.select(*points_df.columns, signal.alias("signal"))


def _throttle_by_chaining(
    alerts_df: DataFrame,
    cooldown_us: int,
    settings: Settings,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Return the alerts to emit, with their sequence ``number``.

    Each alert is linked to the first one after its cooldown, and the chain is traversed from the sensor's first alert.
    """
    series = time_series(settings, *SENSOR_KEYS)
    numbered_df = materialize_fn(
        series.running(
            alerts_df, {"node": count_if_agg()}, own={"reading": max_agg("reading")}
        )
    )
    cooldown_ends_df = numbered_df.select(
        *SENSOR_KEYS, "node", (col("at") + cooldown_us - 1).alias("at")
    )
    last_suppressed_df = series.as_of(
        cooldown_ends_df, numbered_df, {"last_held": max_agg("node")}
    )
    edges_df = last_suppressed_df.withColumn(
        "target", greatest("last_held", "node") + 1
    )
    reachable_df = find_reachable_nodes(
        numbered_df.filter("node = 1"), edges_df, SENSOR_KEYS, materialize_fn
    )
    return numbered_df.join(
        reachable_df, [*SENSOR_KEYS, "node"], "left_semi"
    ).withColumnRenamed("node", "number")
