"""Helpers for training, saving and evaluating models."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, count, lit, when

from depotwatch.storage.folders import Folder
from depotwatch.storage.tables import overwrite_table

_log = logging.getLogger(__name__)


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the ``features`` vector column that MLlib expects, replacing nulls with 0."""
    return array_to_vector(
        array(*[coalesce(col.cast("double"), lit(0.0)) for col in features])
    ).alias("features")


def fit_and_save(estimator: Estimator, train_df: DataFrame, folder: Folder) -> Model:
    """Fit a model, save it as a new version under ``folder/models``, and return the saved copy."""
    model_path = (folder / "models").fresh("model").path
    model = estimator.fit(train_df)
    model.save(model_path)
    return type(model).load(model_path)


def train_and_predict_risk(
    train_df: DataFrame, test_df: DataFrame, label_col: str, folder: Folder
) -> DataFrame:
    """Fit a classifier for the boolean ``label_col`` on ``train_df`` and add its probability to ``test_df`` as ``risk``.

    If ``train_df`` is empty, no model is trained and every risk defaults to 0.5.
    """
    if train_df.isEmpty():
        return test_df.withColumn("risk", lit(0.5))
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=50, tol=1e-5
    )
    model = fit_and_save(
        estimator,
        train_df.select("features", F.col(label_col).cast("double").alias("label")),
        folder,
    )
    return model.transform(test_df).select(
        *test_df.columns, vector_to_array("probability")[1].alias("risk")
    )


def report_risk_metrics(predictions: DataFrame, label_col: str, folder: Folder) -> None:
    """Report ROC AUC and calibration metrics for ``risk`` over the rows where ``label_col`` is not null."""
    labelled = predictions.select(
        "risk", F.col(label_col).cast("double").alias("label")
    ).dropna()
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
    metrics = labelled.agg(
        count("*").alias("labelled_rows"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        avg("risk").alias("mean_risk"),
        avg("label").alias(f"{label_col}_share"),
    )
    report_metrics(metrics, folder)


def report_metrics(metrics: DataFrame, folder: Folder) -> None:
    """Write one row of metrics to the ``folder/quality`` table and log it."""
    _log.info(
        "model quality: %s",
        overwrite_table(metrics, folder / "quality").first().asDict(),
    )
