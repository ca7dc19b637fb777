"""Test that streams restarted after a crash partway through their input match an uninterrupted run."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from depotwatch.plans import archive, ingest, live
from depotwatch.plans.sql import with_shared_ctes
from tests.builders import add_file, at, list_data_files, rows, append_messages
from tests.compare import run_query, connect

TIME_ORDERED_SPLIT = "coalesce(event_time < TIMESTAMP '2024-03-05 06:00:00', true)"
OUT_OF_ORDER_SPLIT = "hash(kafka_offset) % 2 = 0"


def deliver(source_dir: str, target_dir: Path, condition: str) -> None:
    for kind in ("temperature", "humidity"):
        query = (
            "SELECT kafka_partition, kafka_offset, kafka_timestamp AT TIME ZONE 'UTC' AS kafka_timestamp, payload"
            f" FROM messages WHERE kind = '{kind}' AND {condition}"
        )
        add_file(
            target_dir,
            f"{kind}_topic",
            connect(source_dir).sql(with_shared_ctes(query)).to_arrow_table(),
        )


def test_alert_cooldown_persists_across_restarts(spark, tmp_path, out):
    for readings in (
        [("G1", 81, 0), ("G1", 82, 60)],
        [("G1", 83, 899), ("G1", 84, -5)],
        [("G1", 85, 900)],
    ):
        notifications_df = live.stream_alert_cooldown(
            spark, append_messages(tmp_path, readings), out.path
        )
    assert sorted(rows(notifications_df.select("reading", "held_back")).elements()) == [
        (83, 2),
        (84, 0),
    ]
    retracted_df = spark.read.parquet((out / "notifications").path).filter(
        "change = -1"
    )
    assert list(rows(retracted_df.select("reading", "event_time"))) == [(81, at(0))]


def test_alarm_tolerates_future_timestamp_and_applies_corrections(spark, tmp_path, out):
    first_batch = [
        ("G1", 70, 365 * 86_400),
        ("G1", 90, 0),
        ("G1", 90, 1),
        ("G1", 79, 2),
    ]
    assert live.stream_alarm_hysteresis(
        spark, append_messages(tmp_path, first_batch), out.path
    ).isEmpty()
    transitions_df = live.stream_alarm_hysteresis(
        spark, append_messages(tmp_path, [("G1", 91, 2), ("G1", 78, 3)]), out.path
    )
    assert sorted(rows(transitions_df).elements()) == [
        ("G1", at(2), "raised", 91),
        ("G1", at(3), "cleared", 78),
    ]


def test_small_batch_does_not_rewrite_existing_files(spark, tmp_path, out):
    readings = [("G1", 60, second) for second in range(0, 5000, 10)]
    live.stream_window_status(
        spark, append_messages(tmp_path, readings, readings), out.path
    )
    existing_files = list_data_files(out)
    windows_df = live.stream_window_status(
        spark, append_messages(tmp_path, [("G1", 99, 5)]), out.path
    )
    assert rows(windows_df.select("suhu", "readings")) == {(60, 2): 499, (99, 3): 1}
    assert (
        existing_files < list_data_files(out)
        and sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(out) - existing_files
        )
        == 1
    )


def test_late_alert_merges_two_sessions_across_midnight(spark, tmp_path, out):
    data_dir = append_messages(tmp_path, [("G1", 81, -1800), ("G1", 81, 1800)])
    assert live.stream_alert_sessions(spark, data_dir, out.path).count() == 2
    sessions_df = live.stream_alert_sessions(
        spark, append_messages(tmp_path, humidity=[("G1", 71, 0)]), out.path
    )
    assert rows(sessions_df) == {("G1", at(-1800), at(1800), 2, 1): 1}


def test_every_message_is_accepted_or_quarantined_unmodified(spark, odd_dir, out):
    ingest.quarantine_messages(spark, odd_dir, out.path)
    key_columns = ("kind", "kafka_partition", "kafka_offset")
    accepted_df, quarantined_df = (
        spark.read.parquet((out / name).path) for name in ("accepted", "quarantine")
    )
    source_rows = run_query(
        odd_dir, f"SELECT {', '.join(key_columns)}, payload FROM messages"
    )
    assert rows(accepted_df.select(*key_columns)) + rows(
        quarantined_df.select(*key_columns)
    ) == Counter(row[:3] for row in source_rows)
    assert rows(quarantined_df.select(*key_columns, "payload")) <= Counter(source_rows)


def test_history_jobs_read_archive_stream_output(spark, tmp_path, out):
    archive.stream_archive_readings(
        spark, append_messages(tmp_path, [("G1", 81, 0)]), out.path
    )
    archive.stream_archive_readings(
        spark, append_messages(tmp_path, [("G1", 79, 9)], [("G1", 60, 5)]), out.path
    )
    hourly_df = archive.hourly_climate(spark, out.path).select(
        "gudang_id", "suhu_mean", "kelembaban_count"
    )
    assert rows(hourly_df) == {("G1", 80.0, 1): 1}
