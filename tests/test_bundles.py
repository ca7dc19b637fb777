"""Tests for the stream-stream join, which buffers pending readings in bundled state rows."""

from __future__ import annotations
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from depotwatch.config import DEFAULTS
from depotwatch.operators import bundles
from depotwatch.plans import monitor
from depotwatch.sources import folder
from depotwatch.sources.tables import read_topic_messages
from depotwatch.streaming.job import StreamJob
from tests.builders import at, list_data_files, rows, append_messages

NUM_WAREHOUSES = 200


@pytest.fixture
def crowd(tmp_path) -> str:
    """Write topics with one matching pair of readings for each of ``NUM_WAREHOUSES`` warehouses."""
    return append_messages(
        tmp_path,
        *([(f"G{i}", value, 15) for i in range(NUM_WAREHOUSES)] for value in (75, 65)),
    )


@pytest.fixture
def state_writes(monkeypatch) -> list[int]:
    """Record the number of state rows updated per operator and batch whenever a job exits."""
    update_counts = []
    original_exit = StreamJob.__exit__

    def exit_and_record(job: StreamJob, *exc_info) -> None:
        original_exit(job, *exc_info)
        reports = [
            progress
            for query in job.queries.values()
            for progress in query.recentProgress
        ]
        update_counts.extend(
            state.numRowsUpdated
            for progress in reports
            for state in progress.stateOperators
        )

    monkeypatch.setattr(StreamJob, "__exit__", exit_and_record)
    return update_counts


def test_arrival_order_replay_writes_one_state_row_per_bundle(
    spark, crowd, state_writes
):
    assert monitor.stream_join_late_drop(spark, crowd).count() == NUM_WAREHOUSES
    assert 0 < max(state_writes) <= DEFAULTS.state_shards


def test_large_batch_is_split_into_multiple_files(spark, crowd, out, monkeypatch):
    monkeypatch.setattr(folder, "MESSAGES_PER_FILE", NUM_WAREHOUSES // 4)
    topics = folder.FolderTopics(out)
    assert list(topics.deliver_in_turn(read_topic_messages(spark, crowd), lit(1))) == [
        1
    ]
    assert (len(list_data_files(out)), topics.read().count()) == (8, 2 * NUM_WAREHOUSES)


def test_simulated_live_run_stores_no_salted_copies(spark, crowd, state_writes):
    assert (
        monitor.monitor_live_broker(spark, crowd).filter("line_no = 1").count()
        == NUM_WAREHOUSES
    )
    assert 0 < max(state_writes) <= DEFAULTS.state_shards


def test_sliced_replay_writes_one_state_row_per_bundle(spark, crowd, state_writes):
    assert monitor.sliced_status_replay(spark, crowd).count() == NUM_WAREHOUSES
    assert 0 < max(state_writes) <= DEFAULTS.state_shards


def test_progress_metrics_count_bundled_readings_across_restart(
    spark, tmp_path, crowd, out, state_writes
):
    monitor.stream_progress_metrics(spark, crowd, out.path)
    later_readings = [("G1", 60, day * 86_400 + 35) for day in (1, 2)]
    metrics_df = monitor.stream_progress_metrics(
        spark, append_messages(tmp_path, later_readings, later_readings), out.path
    ).filter("stream = 'combined'")
    counts_df = metrics_df.select(
        "batch_id", "held_readings", "released_readings", "late_readings"
    )
    assert sorted(rows(counts_df)) == [
        (0, 2 * NUM_WAREHOUSES, 0, 0),
        (1, 2 * NUM_WAREHOUSES + 2, 0, 0),
        (2, 4, 2 * NUM_WAREHOUSES, 0),
    ]
    assert max(state_writes) <= DEFAULTS.state_shards
