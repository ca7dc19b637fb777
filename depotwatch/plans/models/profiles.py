"""Clustering of warehouses by daily temperature profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    zip_with,
)

from depotwatch.config import DEFAULTS, Sensor, Settings
from depotwatch.functions.clock import utc_date, utc_hour
from depotwatch.operators.readings import filter_in_range
from depotwatch.sources.tables import read_table, read_sensor_history
from depotwatch.storage.folders import resolve_job_folder
from depotwatch.storage.tables import materialize, overwrite_table

HOURS_OF_DAY = range(24)


def build_daily_profiles(readings: DataFrame, sensor: Sensor) -> DataFrame:
    """Build each warehouse's ``profile``: mean-centred averages per UTC hour of day, with 0 for missing hours.

    Dates are weighted equally within each hour's average, so a burst of readings does not skew it.
    """
    hour = utc_hour("event_time").alias("hour")
    by_date_and_hour = filter_in_range(readings, sensor).groupBy(
        "gudang_id", hour, utc_date("event_time")
    )
    by_hour = by_date_and_hour.agg(avg("reading").alias("reading")).groupBy(
        "gudang_id", "hour"
    )
    hourly_means = (
        by_hour.agg(avg("reading").alias("mean"))
        .groupBy("gudang_id")
        .agg(
            count("*").cast("int").alias("hours"),
            avg("mean").alias("level"),
            map_from_entries(collect_list(struct("hour", "mean"))).alias("means"),
        )
    )
    profile = transform(
        lit(list(HOURS_OF_DAY)),
        lambda hour: coalesce(col("means")[hour] - col("level"), lit(0.0)),
    )
    return hourly_means.select("gudang_id", "hours", profile.alias("profile"))


def climate_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    num_clusters: int = 4,
    min_hours: int = 12,
    num_inits: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster the registered warehouses by daily temperature profile, so cooling can be planned per cluster.

    K-means can converge to a poor local optimum, so the best of ``num_inits`` initializations is used. The cluster
    centroids are written to the ``cluster_profiles`` table.
    """
    sensor = settings.temperature
    warehouses = read_table(spark, data_dir, "warehouses")
    profiles = build_daily_profiles(
        read_sensor_history(spark, data_dir, sensor), sensor
    ).join(warehouses, "gudang_id")
    profiles = materialize(
        profiles.filter(col("hours") >= min_hours).select(
            "gudang_id", "hours", "profile"
        )
    )
    assignments = _assign_clusters(
        profiles.withColumn("features", array_to_vector("profile")),
        num_clusters,
        num_inits,
    )

    mean_profile = array(*[avg(col("profile")[hour]) for hour in HOURS_OF_DAY]).alias(
        "mean_profile"
    )
    centroids = overwrite_table(
        assignments.groupBy("cluster_id").agg(
            count("*").alias("warehouses"), mean_profile
        ),
        resolve_job_folder(spark, out_dir, "profile-clusters") / "cluster_profiles",
    )
    # Broadcast the centroids, which have only one row per cluster.
    return assignments.join(broadcast(centroids), "cluster_id").select(
        "gudang_id",
        "hours",
        (array_max("profile") - array_min("profile")).alias("swing"),
        "cluster_id",
        _euclidean_distance("profile", "mean_profile").alias("distance"),
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, num_inits: int
) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    k_means = KMeans(k=num_clusters, maxIter=50, predictionCol="cluster_id")
    models = (k_means.setSeed(seed).fit(profiles) for seed in range(num_inits))
    return min(models, key=lambda model: model.summary.trainingCost).transform(profiles)


def _euclidean_distance(left: str, right: str) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
