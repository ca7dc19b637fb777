"""Anomaly detection on each warehouse's joint distribution of temperature and humidity."""

from __future__ import annotations

import json
import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sqrt, try_divide, when

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import MINUTE, floor_time
from depotwatch.functions.folds import MergeableAggs, agg_exprs, count_if_agg, total
from depotwatch.functions.status import in_range, is_kind
from depotwatch.operators.readings import filter_complete
from depotwatch.sources.tables import read_history
from depotwatch.sources.topics import TopicSource
from depotwatch.storage.tables import materialize, overwrite_table
from depotwatch.streaming.job import Feed, create_stream_job
from depotwatch.streaming.sinks import start_running_totals

# Weight of the fleet-wide prior in each warehouse's baseline, as a number of windows.
FLEET_PRIOR_WEIGHT = 5
# Quantization variance of integer readings. It also prevents zero variance when scoring a stuck sensor.
MIN_VARIANCE = 1 / 12

_WINDOW_KEYS = ["gudang_id", "window_start"]
_MOMENT_EXPRESSIONS = {
    "x": "suhu",
    "y": "kelembaban",
    "xx": "suhu * suhu",
    "yy": "kelembaban * kelembaban",
    "xy": "suhu * kelembaban",
}


def learned_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window: timedelta = 10 * MINUTE,
    significance_level: float = 0.001,
    topics: TopicSource | None = None,
    live: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a joint temperature and humidity baseline per warehouse from history, and score the streams against it.

    The baseline is a bivariate normal distribution of window means; unknown warehouses fall back to the fleet
    baseline. A window's ``score`` is its Mahalanobis distance, so it also detects unusual combinations of two
    typical values. A window is ``anomalous`` if the p-value of that distance is below ``significance_level``.
    The first run in ``out_dir`` fits and saves the baselines, and later runs load them.
    """
    job = create_stream_job(
        spark, "anomalies", topics or data_dir, out_dir, settings, live
    )
    aggs = _window_sums(settings)

    def assign_windows(readings: DataFrame) -> DataFrame:
        return (
            filter_complete(readings)
            .filter(in_range(settings))
            .withColumn("window_start", floor_time("event_time", window))
        )

    baselines_path = job.folder / "patterns"
    fleet_baseline_path = job.folder / "fleet_pattern.json"
    if not fleet_baseline_path.exists():
        history = (
            assign_windows(read_history(spark, data_dir, settings))
            .groupBy(*_WINDOW_KEYS)
            .agg(*agg_exprs(aggs))
        )
        baselines, fleet_baseline = compute_baselines(_with_means(history).dropna())
        overwrite_table(baselines, baselines_path)
        fleet_baseline_path.write_bytes(json.dumps(fleet_baseline).encode())
    baselines, fleet_baseline = spark.read.parquet(baselines_path.path), json.loads(
        fleet_baseline_path.read_text()
    )

    def score_windows(windows: DataFrame) -> DataFrame:
        scores = with_anomaly_scores(_with_means(windows), baselines, fleet_baseline)
        return scores.withColumn(
            "anomalous", col("score") > math.sqrt(-2 * math.log(significance_level))
        )

    with job:
        feed = Feed("scores", assign_windows(job.readings()), settings.upsert_trigger)
        table = start_running_totals(
            job, feed, _WINDOW_KEYS, aggs, finish=score_windows
        )
        job.wait()
    result = table.read().filter(col("score").isNotNull())
    return result.select(
        *_WINDOW_KEYS,
        "suhu",
        "kelembaban",
        "usual_suhu",
        "usual_kelembaban",
        "score",
        "anomalous",
    )


def compute_baselines(windows: DataFrame) -> tuple[DataFrame, dict[str, float | None]]:
    """Return the first and second moments of ``suhu`` and ``kelembaban``, per warehouse (smoothed) and fleet-wide."""
    sums = [
        F.sum(F.expr(expr)).alias(name) for name, expr in _MOMENT_EXPRESSIONS.items()
    ]
    warehouse_sums = materialize(
        windows.groupBy("gudang_id").agg(count("*").alias("windows"), *sums)
    )
    fleet_baseline = (
        warehouse_sums.agg(
            *[
                (F.sum(name) / F.sum("windows")).alias(name)
                for name in _MOMENT_EXPRESSIONS
            ]
        )
        .first()
        .asDict()
    )
    weight = col("windows") + FLEET_PRIOR_WEIGHT
    smoothed = {
        name: (col(name) + FLEET_PRIOR_WEIGHT * lit(mean)) / weight
        for name, mean in fleet_baseline.items()
    }
    return warehouse_sums.withColumns(smoothed), fleet_baseline


def with_anomaly_scores(
    windows: DataFrame, baselines: DataFrame, fleet_baseline: dict[str, float | None]
) -> DataFrame:
    """Add the warehouse's baseline means, and a ``score`` for windows that have both sensor kinds."""
    x, y, xx, yy, xy = (
        coalesce(name, lit(fleet_baseline[name])) for name in _MOMENT_EXPRESSIONS
    )
    var_x = xx - x * x + MIN_VARIANCE
    var_y = yy - y * y + MIN_VARIANCE
    covariance = xy - x * y
    dx = col("suhu") - x
    dy = col("kelembaban") - y
    squared_distance = (
        var_y * dx * dx - 2 * covariance * dx * dy + var_x * dy * dy
    ) / (var_x * var_y - covariance * covariance)
    return windows.join(baselines, "gudang_id", "left").select(
        *windows.columns,
        x.alias("usual_suhu"),
        y.alias("usual_kelembaban"),
        sqrt(squared_distance).alias("score"),
    )


def _window_sums(settings: Settings) -> MergeableAggs:
    aggs = {}
    for sensor, name in zip(settings.sensors, ("suhu", "kelembaban"), strict=True):
        aggs[f"{name}_sum"] = total(when(is_kind(sensor), col("reading")))
        aggs[f"{name}_count"] = count_if_agg(is_kind(sensor))
    return aggs


def _with_means(windows: DataFrame) -> DataFrame:
    return windows.withColumns(
        {
            name: try_divide(f"{name}_sum", f"{name}_count")
            for name in ("suhu", "kelembaban")
        }
    )
