"""Statistics on reading pairs. These jobs never materialize the pairs, so they scale linearly with the readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    sqrt,
    timestamp_micros,
    try_divide,
    when,
)

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import utc_date
from depotwatch.functions.status import in_range, is_alert, is_kind
from depotwatch.operators.nearby import pairing_window
from depotwatch.operators.readings import aggregate_by_instant
from depotwatch.sources.tables import read_history

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def status_daily_counts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the pairs in each of the four statuses per warehouse and day."""
    temperature, humidity = settings.sensors
    counts = aggregate_by_instant(
        read_history(spark, data_dir, settings),
        temperatures=count_if(is_kind(temperature)),
        hot=count_if(is_alert(temperature)),
        humidities=count_if(is_kind(humidity)),
        damp=count_if(is_alert(humidity)),
    )
    window = pairing_window(settings)
    windowed = window.measure(
        counts, partners=window.total("humidities"), damp_partners=window.total("damp")
    )
    daily_counts = (
        windowed.filter("temperatures > 0 and partners > 0")
        .groupBy("gudang_id", utc_date(timestamp_micros("at")).alias("event_day"))
        .agg(
            expr("sum(temperatures * partners) as pairs"),
            expr("sum(hot * damp_partners) as critical"),
            expr("sum(hot * (partners - damp_partners)) as temperature_only"),
            expr("sum((temperatures - hot) * damp_partners) as humidity_only"),
            expr("sum((temperatures - hot) * (partners - damp_partners)) as safe"),
        )
    )
    return daily_counts.withColumn("critical_share", col("critical") / col("pairs"))


def compute_pair_moments(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact sums of temperature ``x``, humidity ``y`` and their products over each warehouse's ``n`` pairs."""
    x, y = (
        when(is_kind(sensor), col("reading").cast("bigint"))
        for sensor in settings.sensors
    )
    sums = aggregate_by_instant(
        readings,
        xs=count(x),
        x=F.sum(x),
        xx=F.sum(x * x),
        ys=count(y),
        y=F.sum(y),
        yy=F.sum(y * y),
    )
    window = pairing_window(settings)
    windowed = window.measure(
        sums, **{name: window.total(name) for name in ("ys", "y", "yy")}
    ).filter("xs > 0 and ys > 0")
    factors = {
        "n": "xs ys",
        "x": "x ys",
        "xx": "xx ys",
        "y": "xs y",
        "yy": "xs yy",
        "xy": "x y",
    }

    def sum_product(temperature_col: str, humidity_col: str) -> Column:
        return F.sum(col(temperature_col).cast(_EXACT_DECIMAL_TYPE) * col(humidity_col))

    return windowed.groupBy("gudang_id").agg(
        *[sum_product(*cols.split()).alias(name) for name, cols in factors.items()]
    )


def climate_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    min_pairs: int = 30,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the correlation and regression slope of humidity against temperature for each warehouse.

    This shows where high temperatures tend to lead to a critical status.
    """
    moments = compute_pair_moments(
        read_history(spark, data_dir, settings).filter(in_range(settings)), settings
    )
    xx = _co_moment("x", "x")
    yy = _co_moment("y", "y")
    xy = _co_moment("x", "y")
    return moments.filter(col("n") >= min_pairs).select(
        "gudang_id",
        col("n").cast("bigint").alias("pairs"),
        try_divide(xy, sqrt(xx * yy)).alias("correlation"),
        try_divide(xy, xx).alias("slope"),
    )


def _co_moment(a: str, b: str) -> Column:
    """Return the sum of (a - mean a) * (b - mean b).

    The sums are first shifted by the rounded means in exact arithmetic, which avoids floating-point
    cancellation and gives exactly 0 for a constant series.
    """
    n = col("n")
    shift_a, shift_b = (
        F.round(col(name).cast("double") / n).cast("int") for name in (a, b)
    )
    shifted_sum_a = col(a) - shift_a * n
    shifted_sum_b = col(b) - shift_b * n
    shifted_sum_ab = col(a + b) - shift_a * col(b) - shift_b * shifted_sum_a
    return (
        shifted_sum_ab.cast("double")
        - shifted_sum_a.cast("double") * shifted_sum_b.cast("double") / n
    )
