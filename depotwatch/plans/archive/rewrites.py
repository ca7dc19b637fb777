"""Archive rewrite jobs: clock skew correction and small-file compaction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from depotwatch.config import DEFAULTS, Settings
from depotwatch.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    utc_date,
)
from depotwatch.operators.medians import lower_median_in_bins, value_counts
from depotwatch.operators.rows import union_all
from depotwatch.operators.series import time_bucket_width
from depotwatch.sources.sizing import scale_tasks_to_history
from depotwatch.sources.tables import read_history
from depotwatch.storage.folders import resolve_job_folder
from depotwatch.storage.tables import Table, passing_steps, overwrite_table

_READING_SCHEMA = "gudang_id string, reading int, kafka_timestamp timestamp, event_time timestamp, kind string"
_COLUMNS = ("kind", "gudang_id", "reading", "kafka_timestamp", "event_time")
_PARTITION_KEYS = ("kind", "event_day")
# A cell is one sensor's rows in one time bucket. The id is first because Spark sorts fastest on a selective leading key.
_CELL_KEYS = ("gudang_id", "slot", *_PARTITION_KEYS)


def history_clock_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_skew: timedelta = 10 * MINUTE,
    max_delay: timedelta = 30 * DAY,
    min_delays: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Correct archived event times for sender clock skew, using the arrival time for missing or implausible ones.

    Skew is the median delay per warehouse and arrival day, over at least ``min_delays`` delays within +/- ``max_skew``.
    Only skews that exceed the watermark delay are applied and written to the ``skews`` table.
    """
    folder = resolve_job_folder(spark, out_dir, "clock-repair")
    keys = ["gudang_id", "arrival_day"]
    delay = col("delay")
    readings = read_history(spark, data_dir, settings).withColumns(
        {
            "arrival_day": utc_date("kafka_timestamp"),
            "delay": micros_between("event_time", "kafka_timestamp"),
        }
    )
    samples = readings.filter(
        isnotnull("gudang_id") & (F.abs(delay) <= to_micros(max_skew))
    )
    tolerance = to_micros(settings.watermark_delay)
    delay_stats = samples.groupBy(keys).agg(
        F.count("*").alias("delays"),
        count_if(delay < -tolerance).alias("ahead"),
        count_if(delay > tolerance).alias("behind"),
    )
    # The counts show whether the median (position ceil(n/2)) exceeds the tolerance, so only those groups are ranked.
    has_skew = (col("delays") >= min_delays) & expr(
        "2 * ahead >= delays or 2 * behind > delays"
    )
    with scale_tasks_to_history(spark, data_dir, settings), passing_steps(
        spark
    ) as materialize_step:
        skewed_groups = materialize_step(
            delay_stats.filter(has_skew).select(*keys, "delays")
        )
        delay_counts = value_counts(
            samples.join(skewed_groups, keys, "left_semi"), *keys, delay
        )
        medians = lower_median_in_bins(
            delay_counts, keys, "delay", bin_width=to_micros(SECOND)
        )
        skews = overwrite_table(
            medians.withColumnRenamed("delay", "skew_micros").join(skewed_groups, keys),
            folder / "skews",
        )

    is_plausible = delay.between(-to_micros(max_skew), to_micros(max_delay))
    skew = col("skew_micros")
    corrected_time = timestamp_micros(unix_micros("event_time") + zeroifnull(skew))
    repaired = readings.join(skews, keys, "left").select(
        *_COLUMNS,
        when(is_plausible, corrected_time)
        .otherwise(col("kafka_timestamp"))
        .alias("repaired_time"),
        when(is_plausible, when(skew.isNull(), "kept").otherwise("shifted"))
        .otherwise("arrival")
        .alias("action"),
    )
    with scale_tasks_to_history(spark, data_dir, settings):
        return overwrite_table(repaired, folder / "repaired")


def history_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rows_per_file: int = 1_000_000,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compact hourly appends into large files, partitioned by kind and day and sorted by warehouse and event time.

    A partition is rewritten only if its row count or checksum differs from that of the appends. Reruns therefore
    skip up-to-date partitions and repair any that an interrupted run left incomplete.
    """
    folder = resolve_job_folder(spark, out_dir, "compaction")
    appends = Table(
        folder / "appends",
        f"{_READING_SCHEMA}, arrival_hour bigint",
        "kind",
        "arrival_hour",
    )
    compacted = Table(
        folder / "compacted",
        f"{_READING_SCHEMA}, event_day string",
        "kind",
        "event_day",
    )
    arrival_hour = unix_seconds(floor_time("kafka_timestamp", HOUR))
    appends.replace(
        read_history(spark, data_dir, settings).withColumn(
            "arrival_hour", arrival_hour
        ),
        compact=True,
    )

    readings = appends.read().withColumn(
        "event_day", coalesce(utc_date("event_time").cast("string"), lit("undated"))
    )
    bucket_width = max(timedelta(microseconds=time_bucket_width(spark)), HOUR)
    bucketed = readings.withColumn("slot", floor_time("event_time", bucket_width))
    with passing_steps(spark) as materialize_step:
        # A single scan of the appends determines both the stale partitions and their file boundaries.
        cell_stats = materialize_step(_compute_group_checksums(bucketed, _CELL_KEYS))
        expected = _collect_partition_checksums(cell_stats)
        if stale := expected - _collect_partition_checksums(
            _compute_group_checksums(compacted.read(), _PARTITION_KEYS)
        ):
            is_stale = concat_ws(" ", *_PARTITION_KEYS).isin(
                [f"{kind} {day}" for kind, day, *_ in stale]
            )
            max_rows = max(count for _, _, count, _ in stale)
            numbered = _with_file_numbers(
                bucketed.filter(is_stale),
                cell_stats.filter(is_stale),
                max_rows,
                rows_per_file,
            )
            repartitioned = numbered.repartition(*_PARTITION_KEYS, "file").select(
                compacted.schema.names
            )
            # Only a partition's last file can be partial, so maxRecordsPerFile correctly splits files that share a task.
            sorted_df = repartitioned.sortWithinPartitions(
                *_PARTITION_KEYS, "gudang_id", "event_time"
            )
            writer = sorted_df.write.options(
                maxRecordsPerFile=rows_per_file, partitionOverwriteMode="dynamic"
            )
            writer.parquet(
                compacted.folder.path, "overwrite", list(compacted.partition_by)
            )
            if mismatches := expected - _collect_partition_checksums(
                _compute_group_checksums(compacted.read(), _PARTITION_KEYS)
            ):
                raise RuntimeError(
                    f"the compacted rows of {min(mismatches)[:2]} differ from the appended ones"
                )
    return (
        spark.read.schema(compacted.schema)
        .parquet(compacted.folder.create().path)
        .select(*_COLUMNS, col("_metadata.file_path").alias("file_id"))
    )


def _compute_group_checksums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's row ``count`` and ``checksum`` (the sum of its row hashes)."""
    checksum = F.sum(xxhash64(*_COLUMNS).cast("decimal(20, 0)"))
    return df.groupBy(*keys).agg(
        F.count("*").alias("count"), checksum.alias("checksum")
    )


def _collect_partition_checksums(group_stats: DataFrame) -> set[tuple]:
    """Collect a ``(kind, event_day, count, checksum)`` tuple for each partition."""
    return set(
        map(
            tuple,
            group_stats.groupBy(*_PARTITION_KEYS)
            .agg(F.sum("count"), F.sum("checksum"))
            .collect(),
        )
    )


def _with_file_numbers(
    df: DataFrame, cell_stats: DataFrame, max_partition_rows: int, rows_per_file: int
) -> DataFrame:
    """Add each row's ``file`` number within its kind and day, using the ``count`` per cell in ``cell_stats``.

    The ranking window covers one cell, never a whole day. If any cell exceeds ``rows_per_file``, rebucket by minute.
    """
    if max_partition_rows <= rows_per_file:
        return df.withColumn("file", lit(0).cast("bigint"))
    if not cell_stats.filter(col("count") > rows_per_file).isEmpty():
        df = df.withColumn("slot", floor_time("event_time", MINUTE))
        cell_stats = _compute_group_checksums(df, _CELL_KEYS)
    # Prepend a sentinel row with the starting offset to each cell. Unlike a join, this needs only one sort.
    cell_window = Window.partitionBy(*_CELL_KEYS).orderBy(
        asc_nulls_last("before"), "event_time"
    )
    rank = F.sum(coalesce("before", lit(1))).over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = (
        union_all([df, _with_cell_offsets(cell_stats)])
        .withColumn("rank", rank)
        .filter(isnull("before"))
    )
    return ranked.withColumn("file", expr(f"rank div {rows_per_file}"))


def _with_cell_offsets(cell_stats: DataFrame) -> DataFrame:
    """Return each cell's starting row offset within its kind and day, as ``before``."""
    site_keys = [*_PARTITION_KEYS, "site"]
    # Wrap the id in a struct to make the join null-safe.
    bucket_counts = cell_stats.withColumn("site", struct("gudang_id"))
    site_counts = bucket_counts.groupBy(site_keys).agg(F.sum("count").alias("count"))

    def compute_offsets(counts: DataFrame, keys: list[str]) -> DataFrame:
        offset = F.sum("count").over(
            Window.partitionBy(keys[:-1]).orderBy(keys[-1])
        ) - col("count")
        return counts.select(*keys, offset.alias(f"before_{keys[-1]}"))

    offsets = compute_offsets(bucket_counts, [*site_keys, "slot"]).join(
        compute_offsets(site_counts, site_keys), site_keys
    )
    return offsets.select(
        *_PARTITION_KEYS,
        "site.gudang_id",
        "slot",
        expr("before_site + before_slot as before"),
    )
