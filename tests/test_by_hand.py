"""Edge-case tests that run jobs on small inputs with hand-written expected rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta

import pytest

from depotwatch.config import DEFAULTS
from depotwatch.plans import archive, climate, goods, ingest, status
from depotwatch.sources.folder import FolderTopics
from tests.builders import add_rows, at, list_data_files, rows
from tests.compare import assert_matches_sql

SHORT_BUCKET_SETTINGS = replace(DEFAULTS, stretch=timedelta(seconds=45))


@pytest.mark.parametrize("job", [climate.rapid_rise_alerts, status.tolerance_sweep])
def test_time_ranges_can_exceed_bucket_width(spark, odd_dir, job):
    assert_matches_sql(
        job(spark, odd_dir, settings=SHORT_BUCKET_SETTINGS), job, odd_dir
    )


def test_tolerance_bounds_are_inclusive(spark, tmp_path):
    humidity = [
        ("G1", value, at(0), at(second))
        for value, second in [(71, -10), (70, 60), (71, 60.000001)]
    ]
    data_dir = add_rows(
        tmp_path,
        temperature_history=[("G1", 81, at(0), at(0))] * 2,
        humidity_history=humidity,
    )
    result = status.tolerance_sweep(
        spark, data_dir, tolerance_seconds=(9, 10, 60), settings=SHORT_BUCKET_SETTINGS
    )
    assert sorted(rows(result)) == [(9, 0, 0, 0, 0), (10, 2, 2, 2, 1), (60, 4, 2, 2, 2)]


def test_clock_repair_shifts_by_median_delay_and_replaces_invalid_timestamps(
    spark, tmp_path
):
    delays_by_warehouse = {
        "slow": [11] * 5 + [600] * 5 + [601],
        "fine": [10] * 10,
        "few": [-60] * 9,
        None: [60] * 10,
    }
    delays_by_warehouse["odd"] = [-600, -601, 30 * 86_400, 30 * 86_400 + 1]
    readings = [
        (warehouse, None, at(0), at(-delay))
        for warehouse, delays in delays_by_warehouse.items()
        for delay in delays
    ]
    data_dir = add_rows(
        tmp_path,
        temperature_history=readings,
        humidity_history=[("slow", 1, at(0), None)],
    )
    assert rows(
        archive.history_clock_repair(spark, data_dir).select(
            "gudang_id", "repaired_time", "action"
        )
    ) == {
        ("slow", at(0), "shifted"): 5,
        ("slow", at(-589), "shifted"): 5,
        ("slow", at(-590), "shifted"): 1,
        ("slow", at(0), "arrival"): 1,
        ("fine", at(-10), "kept"): 10,
        ("few", at(60), "kept"): 9,
        (None, at(-60), "kept"): 10,
        ("odd", at(600), "kept"): 1,
        ("odd", at(-30 * 86_400), "kept"): 1,
        ("odd", at(0), "arrival"): 2,
    }


def test_compaction_fills_files_in_sort_order_and_skips_compacted_partitions(
    spark, tmp_path, out
):
    sorted_keys = [
        (None, 5),
        ("", 9),
        ("A", 0),
        ("A", 1),
        ("A", 70),
        ("A", 70),
        ("a", 0),
    ]
    day_rows = [
        (warehouse, i, at(-3600 * i), at(second))
        for i, (warehouse, second) in enumerate(sorted_keys)
    ]
    data_dir = add_rows(
        tmp_path, temperature_history=[*reversed(day_rows), ("A", 7, at(0), None)]
    )
    archive.history_compaction(spark, data_dir, out.path, rows_per_file=3)
    initial_files = list_data_files(out / "compacted")
    add_rows(tmp_path, humidity_history=[("A", 8, at(0), at(0))] * 2)
    result = archive.history_compaction(spark, data_dir, out.path, rows_per_file=3)
    readings_by_file = defaultdict(list)
    for file_id, reading in rows(result.select("file_id", "reading")).elements():
        readings_by_file[file_id].append(reading)
    assert sorted(map(sorted, readings_by_file.values())) == [
        [0, 1, 2],
        [3, 4, 5],
        [6],
        [7],
        [8, 8],
    ]
    assert initial_files < list_data_files(out / "compacted")


@pytest.mark.parametrize(
    "rows_per_file",
    [2, 5, 100],
    ids=["crowded slots", "several files a day", "one file a day"],
)
def test_compaction_splits_files_at_exact_row_count_with_nulls_and_duplicates(
    spark, tmp_path, rows_per_file
):
    day_keys = [(None, at(5))] * 3 + [
        (None, at(80_000)),
        ("", at(9)),
        ("", at(9)),
        ("A", at(0)),
        *[("A", at(70))] * 4,
    ]
    day_keys += [
        ("A", at(30_000)),
        ("A", at(86_399)),
        ("a", at(0)),
        ("é", at(1)),
        ("é", at(2)),
    ]
    undated_keys = [(None, None)] * 3 + [("A", None)] * 5
    partitions = [day_keys, undated_keys, [("A", at(86_400))], [("A", at(-2e9))]]
    readings = [
        (warehouse, None, at(3600 * (n % 3)), time)
        for keys in partitions
        for n, (warehouse, time) in enumerate(keys[::-1])
    ]
    data_dir = add_rows(tmp_path, humidity_history=readings)
    result = archive.history_compaction(spark, data_dir, rows_per_file=rows_per_file)
    keys_by_file = defaultdict(list)
    for file_id, warehouse, time in rows(
        result.select("file_id", "gudang_id", "event_time")
    ).elements():
        keys_by_file[file_id].append((warehouse, time))
    expected = [
        keys[start : start + rows_per_file]
        for keys in partitions
        for start in range(0, len(keys), rows_per_file)
    ]
    assert Counter(map(tuple, keys_by_file.values())) == Counter(map(tuple, expected))
    assert rows(result.drop("kind", "file_id")) == Counter(readings)


def test_compaction_of_empty_archive_returns_no_rows(spark, tmp_path):
    assert archive.history_compaction(spark, add_rows(tmp_path)).isEmpty()


def test_repairable_messages_are_published_once(spark, tmp_path, out):
    # Synthetic malformed messages.
    fields = [
        ("G1", "80"),
        (" g1 ", "80"),
        ("G1", "80.5"),
        ("G9", '"-0.5"'),
        ("G1", "8e1"),
        ("G1", '"8e1"'),
    ]
    fields += [("G1", "125.5"), ("g1", "true")]
    payload_template = (
        '{{"gudang_id": "{}", "suhu": {}, "timestamp": "2024-03-04T00:00:00"}}'
    )
    messages = [
        (0, offset, at(0), payload_template.format(*pair).encode())
        for offset, pair in enumerate(fields)
    ]
    data_dir = add_rows(
        tmp_path,
        temperature_topic=messages,
        warehouses=[("G1", None, None), ("g1 ", None, None)],
    )
    sink = FolderTopics(out / "broker")
    for _ in range(2):
        result = ingest.quarantine_redrive(spark, data_dir, out.path, outlet=sink)
    repaired = [
        (1, True, "G1", 80),
        (2, True, "G1", 81),
        (3, True, "G9", -1),
        (4, True, "G1", 80),
    ]
    assert rows(
        result.select("kafka_offset", "republished", "gudang_id", "reading")
    ) == Counter(repaired + [(offset, False, None, None) for offset in (5, 6, 7)])
    assert sink.read().count() == 4


def test_lot_chain_sums_each_storage_interval_once_despite_cycles(spark, tmp_path):
    readings = [
        ("G1", value, at(5000), at(second))
        for value, second in [(70, 0), (81, 0), (80, 100), (999, 2000)]
    ]
    intervals = [
        (1, 99, "G1", -50, 60),
        (2, 1, "G1", 1800, None),
        (3, 2, "G1", 90, 80),
        (4, 4, None, 0, 7),
    ]
    intervals += [
        (5, 6, "G1", 0, 1),
        (6, 7, "G1", 0, 2),
        (7, 5, "G1", 0, 4),
        (8, 6, "G1", 0, 8),
        (9, 8, "G2", 0, 16),
    ]
    lots = [
        (lot_id, parent_id, warehouse, None, 1, at(start), end and at(end))
        for lot_id, parent_id, warehouse, start, end in intervals
    ]
    result = goods.lot_chain_exposure(
        spark, add_rows(tmp_path, temperature_history=readings, stock_lots=lots)
    )
    assert sorted(
        (lot_id, chain_length, *[micros // 10**6 for micros in durations])
        for lot_id, chain_length, *durations in rows(result)
    ) == [
        (1, 1, 110, 60, 50),
        (2, 2, 3310, 60, 3150),
        (3, 3, 3310, 60, 3150),
        (4, 1, 7, 0, 7),
        *[(lot_id, 3, 7, 7, 0) for lot_id in (5, 6, 7)],
        (8, 4, 15, 15, 0),
        (9, 5, 31, 15, 16),
    ]
