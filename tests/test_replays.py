"""Tests for the overhead of staging, polling and emitting pairs when replaying stored topics."""

from __future__ import annotations

from collections import Counter
from itertools import product
from unittest.mock import Mock

import pandas as pd
from pyspark.sql.functions import unix_seconds

from depotwatch.operators import bundles
from depotwatch.plans import monitor
from depotwatch.sources.folder import FolderTopics
from depotwatch.sources.tables import read_topic_messages
from depotwatch.streaming.job import Feed, StreamJob
from tests.builders import rows, append_messages


def test_hot_key_emits_multiple_pairs_per_row():
    hot_key_pdf = pd.DataFrame(
        {"gudang_id": "hub", "slot": 0, "clock": 1, "original": True, "at": range(200)}
    )
    state = Mock(getOption=None, getCurrentWatermarkMs=lambda: 0)
    packed_pdf = pd.concat(
        bundles._update_bundle_state(
            [hot_key_pdf.assign(is_left=hot_key_pdf["at"] < 100)],
            state,
            ["at"],
            200,
            counts=True,
        )
    )
    assert len(packed_pdf) < 100 * 100 / 20
    pairs_pdf = packed_pdf.explode(["t_at", "h_at"]).dropna()
    assert sorted(zip(pairs_pdf["t_at"], pairs_pdf["h_at"], strict=True)) == list(
        product(range(100), range(100, 200))
    )
    assert (packed_pdf["admitted"].sum(), packed_pdf["released"].sum()) == (200, 0)


def test_splits_messages_into_batches_without_shuffle(spark, tmp_path, out):
    readings = [("G1", 70, second % 40) for second in range(120)]
    messages_df = read_topic_messages(
        spark, append_messages(tmp_path, readings, readings)
    ).drop("kind")
    topics = FolderTopics(out)
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert list(
        topics.deliver_in_turn(messages_df, unix_seconds("kafka_timestamp") % 60)
    ) == list(range(40))
    assert [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
    ] == [1]
    assert rows(topics.read().select(messages_df.columns)) == rows(messages_df)


def test_feeds_start_with_polling_delay(spark, tmp_path, monkeypatch):
    polling_delays = Counter()
    original_start = StreamJob.start
    original_conf = spark.conf.getAll

    def record_delay_and_start(job: StreamJob, feed: Feed, writer) -> None:
        polling_delays[spark.conf.get("spark.sql.streaming.pollingDelay")] += 1
        original_start(job, feed, writer)

    monkeypatch.setattr(StreamJob, "start", record_delay_and_start)
    assert (
        monitor.stream_progress_metrics(
            spark, append_messages(tmp_path, [("G1", 85, 0)], [("G1", 75, 0)])
        ).count()
        == 3
    )
    assert polling_delays == {"250ms": 3}
    assert spark.conf.getAll == original_conf


def test_sliced_replay_runs_one_batch_per_slice_and_evicts_earlier_state(
    spark, tmp_path, monkeypatch
):
    batches, original_exit = [], StreamJob.__exit__

    def exit_and_record_progress(job: StreamJob, *exc_info) -> None:
        original_exit(job, *exc_info)
        batches.extend(
            progress
            for progress in job.queries["combined"].recentProgress
            if "addBatch" in progress.durationMs
        )

    monkeypatch.setattr(StreamJob, "__exit__", exit_and_record_progress)
    readings = [
        ("G1", 10 * day + hour, 86_400 * day + 3600 * hour + 15)
        for day in range(3)
        for hour in range(2)
    ]
    pairs_df = monitor.sliced_status_replay(
        spark, append_messages(tmp_path, readings, readings)
    ).select("suhu", "kelembaban")
    assert rows(pairs_df) == Counter((value, value) for _, value, _ in readings)
    metrics = [
        (batch.numInputRows, batch.stateOperators[0].numRowsRemoved)
        for batch in batches
    ]
    assert metrics == [(4, 0), (4, 1), (4, 2)]
