"""Test that jobs scale task count rather than task size as the archive grows."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest

from depotwatch.plans.catalog import JOBS
from depotwatch.sources import sizing
from tests.builders import add_rows, at, rows

NUM_TASKS = 20


@pytest.fixture
def run_on_large_archive(spark, tmp_path, monkeypatch):
    """Return a function that runs a job on an archive sized for ``NUM_TASKS`` tasks.

    The function asserts that some stage uses at least that many tasks and returns the output rows.
    """

    def run_job(
        job_name: str, temperature: list[tuple], humidity: list[tuple]
    ) -> Counter:
        data_dir = add_rows(
            tmp_path, temperature_history=temperature, humidity_history=humidity
        )
        archive_bytes = sum(
            file.stat().st_size for file in tmp_path.glob("*_history.parquet/*")
        )
        monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", archive_bytes // NUM_TASKS)
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        original_conf = spark.conf.getAll
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            result = rows(JOBS[job_name](spark, data_dir))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        assert (
            max(
                stage.numTasks
                for stage in map(tracker.getStageInfo, stage_ids)
                if stage
            )
            >= NUM_TASKS
        )
        assert spark.conf.getAll == original_conf
        return result

    return run_job


def test_stuck_sensor_detection_scales_task_count(run_on_large_archive):
    values = [70, 71, *[75] * 30, 72, 73, *[76] * 10, 74, 75, 75, 74]
    readings = [
        ("G1", value, at(1200 * step), at(1200 * step))
        for step, value in enumerate(values)
    ]
    assert run_on_large_archive("stuck_sensors", readings, []) == {
        ("temperature", "G1", at(2400), at(37_200), 75, 30): 1,
        ("temperature", "G1", at(40_800), at(51_600), 76, 10): 1,
    }


def test_outage_detection_scales_task_count(run_on_large_archive):
    temperature = [("G1", 75, at(second), at(second)) for second in (0, 30_000)]
    humidity = [("G1", 65, at(second), at(second)) for second in range(0, 30_001, 3000)]
    outages = run_on_large_archive("sensor_outages", temperature, humidity * 2)
    assert outages == {("temperature", "G1", at(0), at(30_000), 9): 1}


def test_clock_repair_scales_task_count_and_requires_median_skew_above_threshold(
    run_on_large_archive,
):
    delays = {
        "fast": [-11] * 5 + [0] * 5,
        "even": [10] * 5 + [11] * 5,
        "slow": [0] * 5 + [11] * 6,
        "few": [11] * 9,
    }
    skews = {"fast": -11, "slow": 11}
    readings = [
        (site, 75, at(100 + delay), at(100))
        for site in delays
        for delay in delays[site]
    ]
    assert run_on_large_archive("history_clock_repair", readings, []) == Counter(
        (
            "temperature",
            *row,
            at(100 + skews.get(row[0], 0)),
            "shifted" if row[0] in skews else "kept",
        )
        for row in readings
    )
