"""Per-sensor normal ranges and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, percentile_approx

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import utc_date
from depotwatch.operators.medians import value_counts, with_median
from depotwatch.operators.readings import SENSOR_KEYS, filter_complete
from depotwatch.sources.tables import read_history

PERCENTILE_ACCURACY = 1000


def reading_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_readings: int = 10,
    deviations: float = 5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find readings far from their sensor's daily median, including low outliers that fixed thresholds miss.

    Distance is measured in median absolute deviations (MAD), with the MAD floored at 1. Both medians are exact
    and computed from value counts; only the outlier values are joined back to the readings.
    """
    daily_keys = [*SENSOR_KEYS, "event_day"]
    readings = filter_complete(read_history(spark, data_dir, settings)).withColumn(
        "event_day", utc_date("event_time")
    )
    counts_with_median = with_median(
        value_counts(readings, *daily_keys, "reading"),
        daily_keys,
        "reading",
        "day_median",
    )
    distances = counts_with_median.withColumns(
        {
            "distance": F.abs(col("reading") - col("day_median")),
            "day_size": F.sum("copies").over(Window.partitionBy(*daily_keys)),
        }
    )
    outlier_values = with_median(distances, daily_keys, "distance", "day_mad").filter(
        (col("day_size") >= min_readings)
        & (col("distance") > deviations * greatest("day_mad", lit(1)))
    )
    return readings.join(outlier_values, [*daily_keys, "reading"]).select(
        *SENSOR_KEYS, "event_time", "reading", "day_median", "day_mad"
    )


def approx_reading_percentiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each sensor's 5th, 50th and 95th percentiles over all history, as a basis for per-sensor thresholds."""
    readings = read_history(spark, data_dir, settings).filter(
        "gudang_id is not null and reading is not null"
    )
    percentiles = readings.groupBy(*SENSOR_KEYS).agg(
        count("*").alias("readings"),
        percentile_approx("reading", [0.05, 0.5, 0.95], PERCENTILE_ACCURACY).alias(
            "band"
        ),
    )
    return percentiles.select(
        *SENSOR_KEYS,
        "readings",
        *[col("band")[i].alias(name) for i, name in enumerate(("p05", "p50", "p95"))],
    )
