"""Damage risk prediction for stock lots based on their storage conditions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    least,
    lit,
    log1p,
    timestamp_micros,
    try_divide,
    when,
)

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import HOUR, MINUTE, to_micros, micros_between
from depotwatch.functions.folds import total
from depotwatch.functions.status import in_range, is_alert, is_kind
from depotwatch.operators.readings import SENSOR_KEYS, points
from depotwatch.operators.series import time_series
from depotwatch.plans.goods.lots import aggregate_over_stays
from depotwatch.plans.models.training import (
    feature_vector,
    report_risk_metrics,
    train_and_predict_risk,
)
from depotwatch.sources.tables import read_history, read_table
from depotwatch.storage.folders import resolve_job_folder
from depotwatch.storage.tables import materialize, overwrite_table

TRAIN_UNTIL = datetime(2024, 3, 1, tzinfo=UTC)
SCORE_UNTIL = datetime(2024, 3, 4, tzinfo=UTC)
GOODS_CLASSES = ("food", "medicine", "electronics")
MAX_READING_WEIGHT = 30 * MINUTE


def with_storage_features(
    lots: DataFrame, readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add each lot's ``features``: fraction of storage time above each sensor's limit, duration and goods class.

    Each reading is weighted by the time since the previous one, so bursts of readings are not overrepresented.
    """
    lagged = time_series(settings, *SENSOR_KEYS).with_previous(
        points(readings.filter(in_range(settings)))
    )
    weight = least(
        col("at") - col("previous.at"), lit(to_micros(MAX_READING_WEIGHT))
    ).alias("weight")
    samples = materialize(
        lagged.select(
            *SENSOR_KEYS, timestamp_micros("at").alias("event_time"), "reading", weight
        )
    )
    aggs, exposure_ratios = {}, []
    for sensor in settings.sensors:
        aggs[f"{sensor.kind}_time"] = total(when(is_kind(sensor), col("weight")))
        aggs[f"{sensor.kind}_high_time"] = total(when(is_alert(sensor), col("weight")))
        exposure_ratios.append(
            try_divide(f"{sensor.kind}_high_time", f"{sensor.kind}_time")
        )
    storage_hours = greatest(
        micros_between("stored_from", "stored_until") / to_micros(HOUR), lit(0)
    )
    one_hot_classes = [col("goods_class") == name for name in GOODS_CLASSES]
    features = feature_vector(
        [*exposure_ratios, log1p(storage_hours), *one_hot_classes]
    )
    return aggregate_over_stays(lots, samples, aggs, settings).select(
        *lots.columns, features
    )


def damage_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: datetime = TRAIN_UNTIL,
    score_until: datetime = SCORE_UNTIL,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a model of heat and humidity damage on inspection results, and score newer lots for inspection.

    A logistic regression is trained on inspected lots that left storage before ``train_until``; lots that left from
    then until ``score_until`` are scored. A lot is labelled damaged if any of its inspections reports damage.
    """
    folder = resolve_job_folder(spark, out_dir, "damage-risk")
    lots = read_table(spark, data_dir, "stock_lots").filter(
        col("stored_until") < score_until
    )
    labels = (
        read_table(spark, data_dir, "lot_inspections")
        .groupBy("lot_id")
        .agg(bool_or("damaged").alias("damaged"))
    )
    lot_features = with_storage_features(
        lots, read_history(spark, data_dir, settings), settings
    )
    dataset = materialize(lot_features.join(labels, "lot_id", "left"))
    in_train_period = col("stored_until") < train_until
    train_df = dataset.filter(in_train_period & col("damaged").isNotNull())
    predictions = train_and_predict_risk(
        train_df, dataset.filter(~in_train_period), "damaged", folder
    )
    scores = overwrite_table(
        predictions.select("lot_id", "damaged", "risk"), folder / "scores"
    )
    report_risk_metrics(scores, "damaged", folder)
    return scores
