"""Derive validity periods and alerts from the limit change feed."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    struct,
    timestamp_micros,
    unix_micros,
)

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.folds import max_agg
from depotwatch.functions.status import by_kind, exceeds_limit
from depotwatch.operators.readings import SENSOR_KEYS
from depotwatch.operators.rows import skew_safe_join
from depotwatch.operators.series import time_series
from depotwatch.sources.sizing import sized_to_history
from depotwatch.sources.tables import SCHEMAS, read_history, read_table
from depotwatch.storage.folders import Folder, resolve_job_folder
from depotwatch.storage.tables import MergeTable, materialize, shard_column

PERIOD_SCHEMA = "gudang_id string, kind string, valid_from timestamp, valid_to timestamp, upper_limit int, shard int"
INITIAL_LOAD_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)


def get_latest_changes(changes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the latest recorded change per sensor and ``valid_from``, breaking ties by highest ``change_id``."""
    valid_changes = changes.filter(
        col("kind").isin([sensor.kind for sensor in settings.sensors])
    )
    latest_change = F.max(struct("recorded_at", "change_id", "upper_limit")).alias(
        "winner"
    )
    return (
        valid_changes.groupBy(*SENSOR_KEYS, "valid_from")
        .agg(latest_change)
        .select(*SENSOR_KEYS, "valid_from", "winner.*")
    )


def build_validity_periods(
    latest_changes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one SCD Type 2 row per period in which a sensor's limit is constant. The last has a null ``valid_to``."""
    limits = latest_changes.select(
        *SENSOR_KEYS,
        unix_micros("valid_from").alias("at"),
        limit_or_default("upper_limit", settings).alias("upper_limit"),
    )
    return (
        time_series(settings, *SENSOR_KEYS)
        .runs(limits, same="upper_limit")
        .withColumns(
            {
                "valid_from": timestamp_micros("first"),
                "valid_to": timestamp_micros("following"),
            }
        )
        .select("gudang_id", "kind", "valid_from", "valid_to", "upper_limit")
    )


class LimitHistoryStore:
    """Stores validity periods and the deduplicated changes they are derived from.

    A change that repeats the effective limit starts no new period, but it can once a backdated change is inserted
    before it. The periods alone are therefore not enough for an incremental merge.
    """

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS) -> None:
        self.settings = settings
        self.winners = MergeTable(
            folder / "winning_changes",
            f"{SCHEMAS['limit_changes']}, shard int",
            "shard",
        )
        self.periods = MergeTable(folder / "limit_periods", PERIOD_SCHEMA, "shard")

    def merge(self, changes: DataFrame) -> None:
        """Upsert changes and rebuild the periods of the affected sensors. Idempotent and order-independent."""
        affected_keys = changes.select(*SENSOR_KEYS).distinct()

        def with_shard(df: DataFrame) -> DataFrame:
            return df.select("*", shard_column(self.settings.shards))

        def upsert_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return with_shard(
                get_latest_changes(existing.unionByName(incoming), self.settings)
            )

        def replace_periods(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return skew_safe_join(
                existing, affected_keys, SENSOR_KEYS, "left_anti"
            ).unionByName(incoming)

        self.winners.merge(with_shard(changes), upsert_changes)
        new_periods = build_validity_periods(
            skew_safe_join(
                self.winners.read(), affected_keys, SENSOR_KEYS, "left_semi"
            ),
            self.settings,
        )
        self.periods.merge(with_shard(new_periods), replace_periods)


def limit_periods(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_load_until: datetime = INITIAL_LOAD_CUTOFF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the limit change feed, including backdated corrections, into a table of validity periods.

    Changes recorded before ``first_load_until`` form the initial load, and the rest are merged incrementally.
    """
    store = LimitHistoryStore(resolve_job_folder(spark, out_dir, "limits"), settings)
    changes = read_table(spark, data_dir, "limit_changes")
    store.merge(changes.filter(col("recorded_at") < first_load_until))
    store.merge(changes.filter(col("recorded_at") >= first_load_until))
    return store.periods.read().drop("shard")


@sized_to_history
def custom_limit_alerts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return alerts for readings that exceed their warehouse's effective limit at event time.

    Readings are prefiltered to those above the default or their sensor's lowest custom limit before the as-of join.
    """
    latest_changes = materialize(
        get_latest_changes(read_table(spark, data_dir, "limit_changes"), settings)
    )
    min_limits = latest_changes.groupBy(*SENSOR_KEYS).agg(
        F.min("upper_limit").alias("strictest")
    )
    candidates = skew_safe_join(
        read_history(spark, data_dir, settings), min_limits, SENSOR_KEYS, "left"
    ).filter(exceeds_limit(settings) | expr("reading > strictest"))
    with_valid_from = time_series(settings, *SENSOR_KEYS).as_of(
        candidates.withColumn("at", unix_micros("event_time")),
        latest_changes.withColumn("at", unix_micros("valid_from")),
        {"valid_from": max_agg("valid_from")},
    )
    with_limits = with_valid_from.join(
        latest_changes, [*SENSOR_KEYS, "valid_from"], "left"
    ).withColumn("upper_limit", limit_or_default("upper_limit", settings))
    return with_limits.filter("reading > upper_limit").select(
        *SENSOR_KEYS, "event_time", "reading", "upper_limit", "change_id"
    )


def limit_or_default(limit_col: str, settings: Settings) -> Column:
    """Return ``limit_col``, falling back to the default limit for the row's sensor kind when it is null."""
    return coalesce(limit_col, by_kind(settings, lambda sensor: sensor.limit))
