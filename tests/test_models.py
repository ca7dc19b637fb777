"""Tests for the ML jobs, evaluated on held-out data."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from depotwatch.config import TEMPERATURE
from depotwatch.plans import models
from depotwatch.plans.models.next_hour import build_hourly_examples
from tests.builders import READING_SCHEMA, add_rows, at, make_df, append_messages
from tests.compare import run_query

CONSECUTIVE_HOURS_SQL = """
WITH hours AS (
    SELECT gudang_id, date_trunc('hour', event_time) AS hour, avg(suhu) AS mean, max(suhu) > 80 AS hot
    FROM plausible_temperature GROUP BY ALL
)
SELECT earlier.mean, later.mean, earlier.hot, later.hot
FROM hours later
JOIN hours earlier ON later.gudang_id = earlier.gudang_id AND later.hour = earlier.hour + INTERVAL 1 HOUR
WHERE later.hour >= TIMESTAMP '2024-03-02' ORDER BY later.gudang_id, later.hour
"""


@pytest.fixture
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(30):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = squared_distances.argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster_id].mean(axis=0)
                for cluster_id in set(assignments)
            ]
        )
    return squared_distances.min(axis=1).sum()


def read_quality_metrics(spark, out):
    assert len((out / "models").names()) == 1
    return spark.read.parquet((out / "quality").path).first()


def test_damage_risk_ranks_held_out_lots_and_is_calibrated(spark, data_dir, out):
    scores = models.damage_risk_model(spark, data_dir, out.path).toArrow()
    query = """
        SELECT lot_id, bool_or(damaged) FROM stays LEFT JOIN lot_inspections USING (lot_id)
        WHERE stored_until >= TIMESTAMP '2024-03-01' AND stored_until < TIMESTAMP '2024-03-04' GROUP BY lot_id"""
    assert sorted(
        (row["lot_id"], row["damaged"]) for row in scores.to_pylist()
    ) == sorted(run_query(data_dir, query))
    assert all(0 <= risk <= 1 for risk in scores["risk"].to_pylist())

    risks, damaged = (
        scores.drop_null()[name].to_numpy() for name in ("risk", "damaged")
    )
    assert area_under_roc(risks, damaged) >= 0.75
    assert risks.mean() == pytest.approx(damaged.mean(), abs=0.1)
    assert read_quality_metrics(spark, out).area_under_roc == pytest.approx(
        area_under_roc(risks, damaged), abs=0.01
    )


def test_temperature_forecast_beats_naive_baseline(spark, data_dir, out):
    scores = (
        models.temperature_forecast(spark, data_dir, out.path)
        .orderBy("gudang_id", "hour_start")
        .toArrow()
    )
    previous, actual, predicted = (
        scores[f"{name}_suhu"].to_numpy()
        for name in ("previous", "actual", "predicted")
    )
    np.testing.assert_allclose(
        np.c_[previous, actual],
        [row[:2] for row in run_query(data_dir, CONSECUTIVE_HOURS_SQL)],
    )

    rmse, naive_rmse = (
        np.sqrt(np.mean((forecast - actual) ** 2)) for forecast in (predicted, previous)
    )
    assert rmse <= 0.95 * naive_rmse
    assert tuple(read_quality_metrics(spark, out)) == pytest.approx(
        (len(actual), rmse, naive_rmse)
    )


def test_early_warning_ranks_overheated_hours_higher(spark, data_dir, out):
    scores = (
        models.early_warning_model(spark, data_dir, out.path)
        .orderBy("gudang_id", "hour_start")
        .toArrow()
    )
    risks = scores["risk"].to_numpy()
    overheated = scores["overheated"].to_numpy()
    assert list(overheated) == [
        is_hot
        for _, _, was_hot, is_hot in run_query(data_dir, CONSECUTIVE_HOURS_SQL)
        if not was_hot
    ]
    assert area_under_roc(risks, overheated) >= 0.66
    assert risks.mean() == pytest.approx(overheated.mean(), abs=0.05)
    assert read_quality_metrics(spark, out).labelled_rows == len(risks)


def test_hourly_features_do_not_leak_current_or_future_readings(spark):
    def build_features(value_from_hour_30: int) -> list:
        values = [
            70 + step % 7 if step < 90 else value_from_hour_30 for step in range(160)
        ]
        readings = [
            ("temperature", "G1", value, at(1200 * step))
            for step, value in enumerate(values)
        ]
        examples_df = build_hourly_examples(
            make_df(spark, f"kind string, {READING_SCHEMA}", readings), TEMPERATURE
        ).orderBy("hour_start")
        return [row.features for row in examples_df.collect()]

    baseline = build_features(70)
    overheated = build_features(99)
    assert baseline[:30] == overheated[:30]
    assert baseline[30] != overheated[30]


def test_profile_cluster_cost_matches_best_k_means_restart(spark, samples, out):
    query = """
        SELECT gudang_id, map(list(hour), list(mean))
        FROM (SELECT gudang_id, hour(start) AS hour, avg(mean) AS mean FROM (
            SELECT gudang_id, date_trunc('hour', event_time) AS start, avg(suhu) AS mean
            FROM plausible_temperature GROUP BY ALL
        ) GROUP BY ALL)
        JOIN warehouses USING (gudang_id) GROUP BY gudang_id HAVING count(*) >= 12 ORDER BY gudang_id"""
    sites, means = zip(*run_query(samples / "sf0.1", query), strict=True)
    curves = np.array(
        [[by_hour.get(hour, np.nan) for hour in range(24)] for by_hour in means]
    )
    profiles = np.nan_to_num(curves - np.nanmean(curves, axis=1, keepdims=True))

    result = (
        models.climate_profile_clusters(spark, str(samples / "sf0.1"), out.path)
        .orderBy("gudang_id")
        .toArrow()
    )
    assignments = result["cluster_id"].to_numpy()
    centroids = np.array(
        [profiles[assignments == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    stored_profiles = (
        spark.read.parquet((out / "cluster_profiles").path)
        .orderBy("cluster_id")
        .toArrow()
    )
    assert result["gudang_id"].to_pylist() == list(sites)
    np.testing.assert_allclose(
        stored_profiles["mean_profile"].to_pylist(), centroids, atol=1e-9
    )
    np.testing.assert_allclose(result["swing"], np.ptp(profiles, axis=1))
    np.testing.assert_allclose(
        result["distance"], distances[np.arange(len(sites)), assignments], atol=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.95
    assert np.sum(result["distance"].to_numpy() ** 2) <= 1.001 * min(
        k_means_cost(profiles, seed) for seed in range(50)
    )
    assert np.sum(result["distance"].to_numpy() ** 2) <= 0.4 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


def test_profile_clusters_recover_four_daily_patterns(spark, tmp_path):
    peak_hours = np.arange(100)[:, None] % 4 * 6
    hours = np.arange(24)
    noise = np.random.default_rng(9).normal(size=(100, 24))
    curves = np.rint(
        60
        + np.arange(100)[:, None] % 25
        + 4 * np.cos((hours - peak_hours) * np.pi / 12)
        + noise
    )
    data_dir = add_rows(
        tmp_path,
        warehouses=[(f"G{site:02}", None, None) for site in range(100)],
        temperature_history=[
            (f"G{site:02}", int(value), at(0), at(3600 * hour))
            for (site, hour), value in np.ndenumerate(curves)
        ],
    )
    result = (
        models.climate_profile_clusters(spark, data_dir).orderBy("gudang_id").toArrow()
    )
    assignments = result["cluster_id"].to_pylist()
    profiles = curves - curves.mean(axis=1, keepdims=True)
    assert sorted(assignments[:4]) == [0, 1, 2, 3]
    assert assignments == assignments[:4] * 25
    assert np.sum(result["distance"].to_numpy() ** 2) <= 0.4 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


def test_anomaly_scores_flag_unusual_combination_of_normal_values(spark, tmp_path):
    rng = Random(8)
    history = [(at(-600 * window), rng.randrange(-8, 9)) for window in range(1, 300)]
    add_rows(
        tmp_path,
        temperature_history=[
            ("G1", 78 + deviation, time, time) for time, deviation in history
        ]
        + [("G1", 999, at(-1), at(-1))],
        humidity_history=[
            ("G1", 65 + deviation + rng.randrange(-1, 2), time, time)
            for time, deviation in history
        ],
    )
    data_dir = append_messages(
        tmp_path,
        temperature=[
            ("G1", 84, 0),
            ("G1", 84, 600),
            ("G1", 84, 1200),
            ("new", 78, 0),
            (None, 84, 0),
        ],
        humidity=[("G1", 71, 5), ("G1", 59, 605), ("new", 65, 5), (None, 59, 0)],
    )
    scores_df = models.learned_anomaly_scores(spark, data_dir).select(
        "gudang_id", "kelembaban", "anomalous"
    )
    assert sorted(scores_df.collect()) == [
        ("G1", 59, True),
        ("G1", 71, False),
        ("new", 65, False),
    ]
