"""Warehouse registry coverage and fleet-wide alert rates."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    grouping_id,
    inline,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    translate,
    trim,
    when,
    xxhash64,
)

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import DAY, HOUR, floor_time, week_start
from depotwatch.functions.status import exceeds_limit, is_kind
from depotwatch.operators.readings import filter_with_warehouse_and_time
from depotwatch.operators.rows import union_all
from depotwatch.sources.tables import read_history, read_table
from depotwatch.storage.folders import resolve_job_folder
from depotwatch.storage.tables import overwrite_table

# A sketch keeps at most 2**14 hashes (128 KiB). It is exact up to that many ids, with about 1% error above that.
SKETCH_SIZE_LOG2 = 14


def registry_coverage(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check sender ids against the registry for non-reporting sites, missing sensors, and unregistered or misspelt ids.

    If an unregistered id matches a registered one ignoring case and surrounding spaces, ``likely_id`` holds the match.
    """
    registry = read_table(spark, data_dir, "warehouses").select(
        "gudang_id", lit(True).alias("listed")
    )
    senders = (
        read_history(spark, data_dir, settings)
        .filter(col("gudang_id").isNotNull())
        .select("gudang_id", "kind")
    )
    site_counts = (
        union_all([senders, registry])
        .groupBy("gudang_id")
        .agg(
            count_if(is_kind(settings.temperature)).alias("temperature_rows"),
            count_if(is_kind(settings.humidity)).alias("humidity_rows"),
            (count("listed") == 0).alias("unlisted"),
        )
    )
    normalized_id = translate(
        trim("gudang_id"), ascii_lowercase, ascii_uppercase
    ).alias("spelling")
    id_lookup = registry.groupBy(normalized_id).agg(
        F.min("gudang_id").alias("listed_id")
    )
    has_temperature = col("temperature_rows") > 0
    has_humidity = col("humidity_rows") > 0
    state = (
        when(col("unlisted"), "unlisted")
        .when(has_temperature & has_humidity, "complete")
        .when(has_temperature, "temperature_only")
        .when(has_humidity, "humidity_only")
        .otherwise("silent")
    )
    likely_id = when(col("unlisted"), col("listed_id"))
    return (
        site_counts.select("*", normalized_id)
        .join(id_lookup, "spelling", "left")
        .select(
            "gudang_id",
            "temperature_rows",
            "humidity_rows",
            state.alias("state"),
            likely_id.alias("likely_id"),
        )
    )


def region_alert_rollup(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report alert rates by region and goods class, with subtotals and a grand total.

    Readings are pre-aggregated to one row per warehouse, which also avoids a distinct count.
    """
    readings = read_history(spark, data_dir, settings).filter(
        col("reading").isNotNull()
    )
    site_counts = readings.groupBy("gudang_id").agg(
        count("*").alias("readings"), count_if(exceeds_limit(settings)).alias("alerts")
    )
    dimensions = ["region_name", "goods_class"]
    enriched = site_counts.join(
        read_table(spark, data_dir, "warehouses"), "gudang_id", "left"
    ).fillna("unknown", dimensions)
    cube = enriched.cube(*dimensions).agg(
        lit(["region_goods", "region", "goods", "total"])[grouping_id()].alias("grain"),
        F.sum("readings").alias("readings"),
        F.sum("alerts").alias("alerts"),
        count(when(col("alerts") > 0, col("gudang_id"))).alias("alerting_warehouses"),
    )
    alert_share = (col("alerts") / col("readings")).alias("alert_share")
    report = cube.select(
        "grain", *dimensions, "readings", "alerts", alert_share, "alerting_warehouses"
    )
    return report.fillna("all", dimensions)


def approx_alerting_warehouses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the number of distinct warehouses with alerts per hour, day and week.

    One Theta sketch of bounded size is stored per hour. Daily and weekly estimates union the stored sketches.
    """
    alerts = filter_with_warehouse_and_time(
        read_history(spark, data_dir, settings)
    ).filter(exceeds_limit(settings))
    # Hash the ids first because sketches ignore the empty string, which is a valid id.
    summaries = alerts.groupBy(floor_time("event_time", HOUR).alias("hour_start")).agg(
        count("*").alias("alerts"),
        theta_sketch_agg(xxhash64("gudang_id"), SKETCH_SIZE_LOG2).alias("sketch"),
    )
    sketches = overwrite_table(
        summaries,
        resolve_job_folder(spark, out_dir, "alerting-warehouses") / "hourly_sketches",
    )

    def to_period(grain: str, start: Column) -> Column:
        return struct(lit(grain).alias("grain"), start.alias("period_start"))

    hour = col("hour_start")
    periods = array(
        to_period("hour", hour),
        to_period("day", floor_time(hour, DAY)),
        to_period("week", week_start(hour)),
    )
    warehouse_count = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_SIZE_LOG2))
    return (
        sketches.select("alerts", "sketch", inline(periods))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("alerts").alias("alerts"),
            warehouse_count.alias("alerting_warehouses"),
        )
    )
