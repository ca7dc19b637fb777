"""Test that batch jobs that write tables are safe to rerun."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from depotwatch.config import DEFAULTS, SHORT_LABELS, TEMPERATURE
from depotwatch.plans import archive, ingest, status
from depotwatch.plans.archive.readings import validate_totals
from depotwatch.sources.folder import FolderTopics
from tests.builders import (
    add_rows,
    at,
    list_data_files,
    make_df,
    make_payload,
    rows,
    append_messages,
)
from tests.compare import assert_matches_sql


def test_incremental_daily_summary_does_not_read_history_tables(spark, tmp_path, out):
    history_dir = add_rows(
        tmp_path / "first", temperature_history=[("G1", 70, at(5), at(5))]
    )
    archive.daily_summary_upsert(spark, history_dir, out.path)
    summary_df = archive.daily_summary_upsert(
        spark,
        append_messages(tmp_path / "later", [("G1", 70, 5), ("G1", 90, 6)]),
        out.path,
    )
    assert rows(summary_df.select("readings", "high_readings", "mean_reading")) == {
        (2, 1, 80.0): 1
    }
    summary_df = archive.daily_summary_upsert(
        spark, append_messages(tmp_path / "later", [("G1", 98, 7)]), out.path
    )
    assert rows(summary_df.select("readings", "high_readings", "mean_reading")) == {
        (3, 2, 86.0): 1
    }


def test_backfill_clears_partition_with_no_remaining_pairs(spark, tmp_path, out):
    add_rows(
        tmp_path,
        temperature_history=[("G1", 85, at(0), at(0))],
        humidity_history=[("G1", 75, at(8), at(8))],
    )
    assert status.status_backfill(spark, str(tmp_path), out.path).count() == 1
    strict_settings = replace(DEFAULTS, tolerance=timedelta(seconds=2))
    assert (
        status.status_backfill(
            spark, str(tmp_path), out.path, settings=strict_settings
        ).count()
        == 0
    )


def test_each_record_is_published_once(spark, tmp_path, out):
    sink = FolderTopics(out / "broker")
    for record_id in (1, 2):
        data_dir = add_rows(
            tmp_path, reading_outbox=[(record_id, "humidity", "G1", 60, at(0))] * 2
        )
        published_df = ingest.publish_readings(spark, data_dir, out.path, outlet=sink)
    assert rows(published_df.select("record_id")) == {(1,): 1, (2,): 1}
    assert sink.read().count() == 2


def test_late_repair_does_not_rewrite_existing_pairs(spark, odd_dir, out):
    status.status_late_repair(spark, odd_dir, out.path)
    existing_files = list_data_files(out / "status" / "repaired=false")
    assert_matches_sql(
        status.status_late_repair(spark, odd_dir, out.path),
        status.status_late_repair,
        odd_dir,
    )
    assert list_data_files(out / "status" / "repaired=false") == existing_files != set()


def test_merge_upserts_readings_without_rewriting_other_partitions(
    spark, tmp_path, out
):
    data_dir = add_rows(
        tmp_path,
        temperature_history=[("G1", 70, at(-10), at(-10)), ("G1", 99, at(4), at(5))],
    )
    archive.history_merge(spark, data_dir, out.path)
    previous_day_files = list_data_files(out / "readings" / "event_day=2024-03-03")
    merged_df = archive.history_merge(
        spark,
        append_messages(tmp_path, [("G1", 71, 5), ("G1", 72, 6), ("G1", 72, 6)]),
        out.path,
    )
    assert rows(merged_df.select("reading", "is_new")) == {
        (70, False): 1,
        (71, False): 1,
        (72, True): 1,
    }
    assert (
        list_data_files(out / "readings" / "event_day=2024-03-03")
        == previous_day_files
        != set()
    )


def test_backfill_applies_settings_and_preserves_other_partitions(spark, tmp_path, out):
    def write_day(start: int) -> str:
        return add_rows(
            tmp_path / str(start),
            temperature_history=[("G1", 30, at(start), at(start))],
            humidity_history=[("G1", 50, at(start), at(start + 60))],
        )

    settings = replace(
        DEFAULTS.with_limits(25, 45),
        tolerance=timedelta(minutes=1),
        labels=SHORT_LABELS,
    )
    status.status_backfill(spark, write_day(0), out.path, settings=settings)
    status_df = status.status_backfill(
        spark, write_day(86_400), out.path, settings=settings
    ).select("event_time", "status")
    assert sorted(rows(status_df).elements()) == [
        (at(0), SHORT_LABELS.critical),
        (at(86_400), SHORT_LABELS.critical),
    ]


def test_retention_raises_on_mismatched_totals(spark):
    readings_df = make_df(
        spark, "gudang_id string, reading int", [("G1", 80), ("G1", 81)]
    )
    rollups_df = make_df(
        spark, "gudang_id string, readings bigint, sum_suhu bigint", [("G1", 2, 160)]
    )
    with pytest.raises(RuntimeError, match="G1"):
        validate_totals(readings_df, rollups_df)


def test_second_json_replay_reads_only_new_files(spark, tmp_path, out):
    data_dir = add_rows(
        tmp_path,
        temperature_history=[
            ("G1", 81, at(second), at(second)) for second in range(20)
        ],
    )
    ingest.replay_json_files(spark, data_dir, out.path)
    export_dir = Path((out / "json" / TEMPERATURE.topic).path)
    assert len(list(export_dir.glob("part-*"))) > 1
    (export_dir / "more.txt").write_bytes(make_payload(TEMPERATURE, "G2", 90, at(0)))
    assert rows(ingest.replay_json_files(spark, data_dir, out.path).select("suhu")) == {
        (81,): 20,
        (90,): 1,
    }
