"""One-hour-ahead temperature forecasting and overheating prediction."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, struct

from depotwatch.config import DEFAULTS, Sensor, Settings
from depotwatch.functions.clock import HOUR, floor_time, shift_time, utc_hour
from depotwatch.operators.readings import filter_in_range
from depotwatch.plans.models.training import (
    feature_vector,
    fit_and_save,
    report_metrics,
    report_risk_metrics,
    train_and_predict_risk,
)
from depotwatch.sources.tables import read_sensor_history
from depotwatch.storage.folders import resolve_job_folder
from depotwatch.storage.tables import materialize, overwrite_table

TRAIN_UNTIL = datetime(2024, 3, 2, tzinfo=UTC)


def build_hourly_examples(readings: DataFrame, sensor: Sensor) -> DataFrame:
    """Build one row per warehouse and hour where both that hour and the previous one have readings.

    Each row has the labels (``actual_suhu``, ``overheated``), their previous-hour values (``previous_suhu``,
    ``was_overheated``), and ``features`` derived from earlier hours only: recent temperatures, their deviation
    from the warehouse's historical mean, and the warehouse's baseline for that hour of day.
    """
    hourly = (
        filter_in_range(readings, sensor)
        .groupBy("gudang_id", floor_time("event_time", HOUR).alias("hour_start"))
        .agg(
            avg("reading").alias("actual_suhu"),
            F.max("reading").alias("peak"),
            F.max(struct("event_time", "reading"))["reading"].alias("closing"),
            (F.max("reading") > sensor.limit).alias("overheated"),
        )
    )
    warehouse_window = Window.partitionBy("gudang_id").orderBy("hour_start")
    history_window = warehouse_window.rowsBetween(Window.unboundedPreceding, -1)
    same_hour_window = history_window.partitionBy("gudang_id", utc_hour("hour_start"))
    hourly_mean = col("actual_suhu")
    overheated = col("overheated").cast("int")

    def seasonal_mean(value: Column) -> Column:
        # Count the overall mean as one extra observation to stabilize estimates for the first few days.
        same_hour_sum = coalesce(F.sum(value).over(same_hour_window), lit(0))
        return (same_hour_sum + avg(value).over(history_window)) / (
            count(value).over(same_hour_window) + 1
        )

    def lag(col_name: str, offset: int = 1) -> Column:
        return F.lag(col_name, offset).over(warehouse_window)

    reference_temps = [
        lag("closing"),
        lag("peak"),
        lag("actual_suhu", 2),
        avg(hourly_mean).over(warehouse_window.rowsBetween(-24, -1)),
        avg(hourly_mean).over(history_window),
        col("usual_suhu"),
        lag("usual_suhu"),
        lit(sensor.limit),
    ]
    features = [temp - lag("actual_suhu") for temp in reference_temps] + [
        avg(overheated).over(history_window),
        col("usual_heat"),
    ]
    examples = hourly.withColumns(
        {
            "usual_suhu": seasonal_mean(hourly_mean),
            "usual_heat": seasonal_mean(overheated),
        }
    ).select(
        "gudang_id",
        "hour_start",
        "actual_suhu",
        "overheated",
        lag("actual_suhu").alias("previous_suhu"),
        lag("overheated").alias("was_overheated"),
        (shift_time(lag("hour_start"), HOUR) == col("hour_start")).alias("follows"),
        feature_vector(features),
    )
    return examples.filter("follows").drop("follows")


def temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: datetime = TRAIN_UNTIL,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast each warehouse's mean temperature one hour ahead, for the hours from ``train_until`` on.

    A single ridge regression predicts the hour-over-hour change for all warehouses, so new ones need no retraining.
    """
    folder = resolve_job_folder(spark, out_dir, "forecast")
    train_df, test_df = _train_test_split(
        spark, data_dir, train_until, settings.temperature
    )
    if train_df.isEmpty():
        predicted_deltas = test_df.withColumn("prediction", lit(0.0))
    else:
        train_df = train_df.withColumn(
            "label", col("actual_suhu") - col("previous_suhu")
        )
        predicted_deltas = fit_and_save(
            LinearRegression(solver="normal", regParam=0.01), train_df, folder
        ).transform(test_df)
    predicted_temp = (col("previous_suhu") + col("prediction")).alias("predicted_suhu")
    forecasts = predicted_deltas.select(
        "gudang_id", "hour_start", "previous_suhu", "actual_suhu", predicted_temp
    )
    scores = overwrite_table(forecasts, folder / "scores")

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("actual_suhu")) ** 2))

    rmse_cols = [
        rmse("predicted_suhu").alias("model_rmse"),
        rmse("previous_suhu").alias("previous_hour_rmse"),
    ]
    report_metrics(scores.agg(count("*").alias("hours"), *rmse_cols), folder)
    return scores


def early_warning_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: datetime = TRAIN_UNTIL,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the probability that a warehouse that stayed within its limit for an hour overheats in the next."""
    folder = resolve_job_folder(spark, out_dir, "early-warning")
    splits = _train_test_split(spark, data_dir, train_until, settings.temperature)
    train_df, test_df = (split.filter("not was_overheated") for split in splits)
    predictions = train_and_predict_risk(train_df, test_df, "overheated", folder)
    scores = overwrite_table(
        predictions.select("gudang_id", "hour_start", "overheated", "risk"),
        folder / "scores",
    )
    report_risk_metrics(scores, "overheated", folder)
    return scores


def _train_test_split(
    spark: SparkSession, data_dir: str, cutoff: datetime, sensor: Sensor
) -> tuple[DataFrame, DataFrame]:
    """Return the training set (hours ending by ``cutoff``) and the test set (hours starting at or after it)."""
    examples = materialize(
        build_hourly_examples(read_sensor_history(spark, data_dir, sensor), sensor)
    )
    return examples.filter(shift_time("hour_start", HOUR) <= cutoff), examples.filter(
        col("hour_start") >= cutoff
    )
