"""Tests for status classification, report rendering and UTC time helpers."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime, timedelta

from depotwatch.config import DEFAULTS
from depotwatch.functions.clock import (
    HOUR,
    format_utc_timestamp,
    floor_time,
    utc_date,
    utc_hour,
    week_start,
)
from depotwatch.functions.status import classify_status
from depotwatch.operators.reports import table_layouts, text_layouts
from tests.builders import at, make_df, rows

ENTRY_SCHEMA = (
    "gudang_id string, suhu int, kelembaban int, event_time timestamp, status string"
)


def test_status_thresholds_are_exclusive_and_ignore_nulls(spark):
    expected = [
        (81, 71, "PERINGATAN KRITIS - Bahaya tinggi! Barang berisiko rusak"),
        (81, 70, "Suhu tinggi, kelembaban normal"),
        (85, None, "Suhu tinggi, kelembaban normal"),
        (80, 71, "Kelembaban tinggi, suhu aman"),
        (None, 75, "Kelembaban tinggi, suhu aman"),
        (80, 70, "Aman"),
        (None, None, "Aman"),
    ]
    readings_df = make_df(
        spark, "suhu int, kelembaban int", [row[:2] for row in expected]
    )
    assert rows(readings_df.select("*", classify_status(DEFAULTS))) == Counter(expected)
    assert rows(readings_df.select(classify_status(DEFAULTS.with_limits(85, 75)))) == {
        ("Aman",): len(expected)
    }


def test_text_reports(spark):
    entries_df = make_df(spark, ENTRY_SCHEMA, [("G2", 78, None, at(0), "Aman")])
    layouts = text_layouts(DEFAULTS)
    assert list(rows(layouts["temperature"].render(entries_df))) == [
        (1, "Gudang G2: Suhu 78°C")
    ]
    assert list(rows(layouts["humidity"].render(entries_df))) == [
        (1, "Gudang G2: Kelembaban None%")
    ]
    expected_lines = [
        "Gudang G2:",
        "  - Suhu: 78°C",
        "  - Kelembaban: None%",
        "  - Status: Aman",
        "-" * 40,
    ]
    assert sorted(rows(layouts["combined"].render(entries_df))) == list(
        enumerate(expected_lines, 1)
    )


def test_table_cells_are_padded_by_code_points_and_never_truncated(spark):
    entries_df = make_df(
        spark,
        ENTRY_SCHEMA,
        [
            ("🏭", 81, None, at(1.9), "Aman"),
            ("a-very-long-id", 123456, 71, None, "Aman"),
        ],
    )
    layout = table_layouts(DEFAULTS)["temperature"]
    assert layout.column_names == "| gudang_id  | suhu  | timestamp           |"
    assert set(rows(layout.render(entries_df))) == {
        (1, "| 🏭          | 81    | 2024-03-04 00:00:01 |"),
        (1, "| a-very-long-id | 123456 | N/A                 |"),
    }


def test_time_helpers_use_utc_before_1970_and_across_daylight_saving(spark):
    boundaries = [
        datetime(1970, 1, 1, tzinfo=UTC),
        datetime(2024, 3, 10, tzinfo=UTC),
        datetime(2024, 11, 3, tzinfo=UTC),
    ]
    times = [
        boundary + timedelta(minutes=30 * step, microseconds=-1)
        for boundary in boundaries
        for step in range(16)
    ]
    result_df = make_df(spark, "time timestamp", [(time,) for time in times]).select(
        floor_time("time", HOUR),
        utc_date("time"),
        utc_hour("time"),
        utc_date(week_start("time")),
        format_utc_timestamp("time"),
    )
    assert rows(result_df) == Counter(
        (
            time.replace(minute=0, second=0, microsecond=0),
            time.date(),
            time.hour,
            time.date() - timedelta(days=time.weekday()),
            f"{time:%Y-%m-%d %H:%M:%S}",
        )
        for time in times
    )
