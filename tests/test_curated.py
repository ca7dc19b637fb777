"""Tests for corrections and crash recovery in the pipeline of raw, cleaned and report tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from depotwatch.config import DEFAULTS, HUMIDITY, TEMPERATURE
from depotwatch.plans.monitor.curated import CuratedTables, monitor_curated_tables
from tests.builders import (
    add_rows,
    at,
    list_data_files,
    make_payload,
    rows,
    append_messages,
)


def test_correction_updates_previous_hour_despite_crash_between_table_writes(
    spark, tmp_path, out
):
    temperature = [
        ("G1", 81, 3590),
        ("G1", 85, 3590),
        ("G1", 83, 3589),
        ("G1", 126, 5),
        ("", 90, 5),
        ("G2", 70, 5),
    ]
    data_dir = append_messages(tmp_path, temperature, [("G1", 71, 3600)])
    unchanged_row = ("G2", at(0), 1, 0, 70, None, 70.0, None, 0)
    assert sorted(
        rows(monitor_curated_tables(spark, data_dir, out.path)).elements()
    ) == [
        ("G1", at(0), 2, 2, 85, None, 84.0, None, 1),
        ("G1", at(3600), 1, 1, None, 71, None, 71.0, 0),
        unchanged_row,
    ]
    initial_files = list_data_files(out)

    add_rows(
        tmp_path,
        humidity_topic=[(0, 1, at(90_000), make_payload(HUMIDITY, "G1", 60, at(3600)))],
    )
    with patch.object(CuratedTables, "summarise", side_effect=OSError), pytest.raises(
        StreamingQueryException
    ):
        monitor_curated_tables(spark, data_dir, out.path)
    assert sorted(
        rows(monitor_curated_tables(spark, data_dir, out.path)).elements()
    ) == [
        ("G1", at(0), 2, 2, 85, None, 84.0, None, 0),
        ("G1", at(3600), 1, 0, None, 60, None, 60.0, 0),
        unchanged_row,
    ]
    tables = CuratedTables(out)
    assert [
        table.read().count() for table in (tables.raw, tables.invalid, tables.readings)
    ] == [8, 2, 4]
    assert initial_files < list_data_files(out) and tables.report.part(1).count() == 2


@pytest.mark.parametrize("stretch", [3600, 45], ids=["whole hours", "short stretches"])
def test_report_deduplicates_readings_across_days_and_excludes_nulls(
    spark, tmp_path, monkeypatch, stretch
):
    monkeypatch.setattr("depotwatch.storage.tables.PARTS_PER_COMPACTION", 2)
    # Each tuple is (arrival day, warehouse, value, event time).
    temperature = [(0, "G1", 90, at(3595))] * 2 + [
        (0, "G1", 99, at(5)),
        (0, "G2", 70, at(5)),
        (0, None, 90, at(5)),
    ]
    temperature += [
        (1, "G1", 70, at(5)),
        (1, "G1", 90, at(3595)),
        (1, "G1", None, at(5)),
        (2, "G1", 90, None),
    ]
    humidity = [
        (0, "G1", 60, at(3605)),
        (3, "G1", 71, at(3605)),
        (3, "G1", 71, at(3605)),
    ]
    topics = {
        f"{sensor.kind}_topic": [
            (0, offset, at(86_400 * day), make_payload(sensor, *fields))
            for offset, (day, *fields) in enumerate(messages)
        ]
        + [(1, 0, at(0), None)]
        for sensor, messages in [(TEMPERATURE, temperature), (HUMIDITY, humidity)]
    }
    settings = replace(DEFAULTS, stretch=timedelta(seconds=stretch))
    assert rows(
        monitor_curated_tables(spark, add_rows(tmp_path, **topics), settings=settings)
    ) == {
        ("G1", at(0), 2, 1, 90, None, 80.0, None, 1): 1,
        ("G1", at(3600), 1, 1, None, 71, None, 71.0, 0): 1,
        ("G2", at(0), 1, 0, 70, None, 70.0, None, 0): 1,
    }


def test_empty_topics_produce_empty_report(spark, tmp_path):
    assert monitor_curated_tables(spark, add_rows(tmp_path)).isEmpty()
