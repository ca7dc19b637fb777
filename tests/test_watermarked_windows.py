"""Tests for streaming jobs that bound their work by dropping late readings when a watermark delay is set."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest

from depotwatch.config import HUMIDITY
from depotwatch.plans import ingest, live
from tests.builders import add_rows, at, make_payload, rows, append_messages
from tests.compare import assert_matches_sql

LATENESS = timedelta(hours=2)


def make_random_readings(
    seed: int, threshold: int, start_seconds: int, end_seconds: int
) -> list[tuple]:
    rng = Random(seed)
    seconds = [
        start + offset
        for start in range(start_seconds, end_seconds, 1800)
        for offset in (0, 0, 0, 9.999999, 10)
    ]
    return [
        (
            rng.choice(["G1", "", None]),
            threshold + rng.randrange(3),
            rng.choice(seconds),
        )
        for _ in range(60)
    ]


@pytest.mark.parametrize(
    "job",
    [
        live.stream_window_status,
        live.stream_sustained_humidity,
        live.stream_alert_sessions,
    ],
)
def test_closed_windows_match_sql_across_restarts_and_ignore_late_readings(
    spark, tmp_path, out, job
):
    on_time_dir = tmp_path / "punctual"
    all_readings_dir = tmp_path / "everything"
    add_rows(
        all_readings_dir,
        humidity_topic=[
            (1, 0, at(0), make_payload(HUMIDITY, "fast clock", 99, at(10**8)))
        ],
    )
    for start_seconds, end_seconds in ((0, 14_400), (10_800, 21_600)):
        readings = make_random_readings(
            1, 80, start_seconds, end_seconds
        ), make_random_readings(2, 70, start_seconds, end_seconds)
        append_messages(on_time_dir, *readings)
        append_messages(all_readings_dir, *readings)
        if start_seconds:
            append_messages(all_readings_dir, humidity=[("next day", 99, 86_400)])
        job(spark, str(all_readings_dir), out.path, allowed_lateness=LATENESS)

    input_with_late_readings = append_messages(
        all_readings_dir, [("G1", 99, 0)] * 3, [("G1", 99, 0)] * 3
    )
    assert (
        assert_matches_sql(
            job(spark, input_with_late_readings, out.path, allowed_lateness=LATENESS),
            job,
            on_time_dir,
        )
        > 0
    )


def test_deduplicates_retries_within_watermark_after_restart(spark, tmp_path, out):
    for readings in (
        [("G1", 81, 0)] * 2,
        [("G1", 81, 0), ("G1", 82, 0), (None, 83, 0)],
    ):
        deduplicated_df = ingest.stream_dedup_readings(
            spark, append_messages(tmp_path, readings), out.path, horizon=LATENESS
        )
    assert rows(deduplicated_df.select("reading")) == {(81,): 1, (82,): 1}
