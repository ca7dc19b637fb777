"""Test the interval joins against a brute-force pairwise comparison of readings."""

from __future__ import annotations
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from depotwatch.config import DEFAULTS, HUMIDITY, TEMPERATURE
from depotwatch.plans import status
from depotwatch.streaming.tuning import session_options
from tests.builders import add_rows, at, rows

SHUFFLE_JOIN_OPTIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SALTED_SETTINGS = replace(
    DEFAULTS,
    temperature=replace(TEMPERATURE, busy_warehouses=("A", "")),
    humidity=replace(HUMIDITY, busy_warehouses=("A", "a")),
)
SETTINGS_VARIANTS = {
    "default": DEFAULTS,
    "narrowest slots": replace(DEFAULTS, slot_tolerances=1),
    "no tolerance": replace(DEFAULTS, tolerance=timedelta(0)),
    "fractional tolerance": replace(DEFAULTS, tolerance=timedelta(seconds=2.5)),
    "salted": SALTED_SETTINGS,
}


def make_random_readings(seed: int) -> list[tuple]:
    """Generate readings around the Unix epoch, many separated by exactly the join tolerance or a microsecond more."""
    rng = Random(seed)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    times = [
        epoch + timedelta(seconds=2.5 * step, microseconds=offset)
        for step in range(-40, 40)
        for offset in (0, 0, 1)
    ]
    readings = [
        (
            rng.choice(["A", "a", "", f"only {seed}", None]),
            rng.choice([None, 1, 2]),
            rng.choice(times),
        )
        for _ in range(150)
    ]
    return [*readings, *readings[:10], ("A", 1, None)]


def test_batch_join_spreads_duplicate_rows_across_partitions(spark, tmp_path):
    duplicates = [("A1", 99, at(0), at(0))] * 600
    pairs_df = status.critical_pairs(
        spark,
        add_rows(tmp_path, temperature_history=duplicates, humidity_history=duplicates),
    )
    with session_options(spark, SHUFFLE_JOIN_OPTIONS):
        partition_sizes = rows(pairs_df.select(spark_partition_id()))
    assert (
        partition_sizes.total() == 600 * 600
        and max(partition_sizes.values()) < partition_sizes.total() / 3
    )
