"""Detection of warehouses with correlated temperature alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import MINUTE, floor_time
from depotwatch.operators.overlaps import find_overlap_groups
from depotwatch.operators.readings import (
    filter_with_warehouse_and_time,
    threshold_alerts,
)
from depotwatch.operators.sessions import sessionize
from depotwatch.sources.tables import read_table, read_sensor_history


def shared_cause_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    quiet: timedelta = 30 * MINUTE,
    min_shared: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Group warehouses in a region that repeatedly overheat in the same minute, suggesting shared power or cooling.

    An onset is the first temperature alert of a session, with ``quiet`` as the session gap. Two warehouses are linked
    if they share at least ``min_shared`` onset minutes, and each group is a connected component.
    """
    sensor = settings.temperature
    alerts = filter_with_warehouse_and_time(
        threshold_alerts(read_sensor_history(spark, data_dir, sensor), sensor)
    )
    regions = read_table(spark, data_dir, "warehouses").filter(
        col("region_name").isNotNull()
    )
    onsets = sessionize(alerts, ["gudang_id"], quiet).join(regions, "gudang_id")
    minute = unix_micros(floor_time("started_at", MINUTE))
    onset_minutes = onsets.select("region_name", "gudang_id", minute).toDF(
        "scope", "owner", "item"
    )
    return find_overlap_groups(onset_minutes, min_shared).withColumnRenamed(
        "owner", "gudang_id"
    )
