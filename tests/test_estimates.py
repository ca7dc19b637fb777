"""Tests that approximate jobs stay within their error bounds when compared with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from depotwatch.plans import delivery, fleet, live, sensors
from tests.builders import (
    add_rows,
    at,
    simulate_crash_before_commit,
    rows,
    append_messages,
)
from tests.compare import run_query


def assert_ranks_within_error(
    estimates: list[int],
    quantiles: tuple[float, ...],
    sorted_values: list[int],
    error: float,
) -> None:
    assert estimates == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        rank_tolerance = error * len(sorted_values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= quantile * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def test_delay_percentiles(spark, odd_dir):
    query = """
        SELECT kind, date_trunc('hour', kafka_timestamp),
               list_sort(list(epoch_us(kafka_timestamp) - epoch_us(event_time)))
        FROM messages WHERE event_time IS NOT NULL GROUP BY ALL"""
    exact = {(kind, hour): delays for kind, hour, delays in run_query(odd_dir, query)}
    result = rows(delivery.approx_delay_percentiles(spark, odd_dir))
    assert result.total() == len(exact)
    for kind, hour, message_count, *estimates, max_delay in result:
        delays = exact[kind, (hour - hour.utcoffset()).replace(tzinfo=None)]
        assert (message_count, max_delay) == (len(delays), delays[-1])
        assert_ranks_within_error(estimates, (0.5, 0.95, 0.99), delays, error=0.002)


def test_reading_percentiles(spark, samples):
    query = """
        SELECT kind, gudang_id, list_sort(list(reading))
        FROM history WHERE gudang_id IS NOT NULL AND reading IS NOT NULL GROUP BY ALL"""
    exact = {
        (kind, warehouse): readings
        for kind, warehouse, readings in run_query(samples / "sf0.1", query)
    }
    result = rows(sensors.approx_reading_percentiles(spark, str(samples / "sf0.1")))
    assert result.total() == len(exact)
    for kind, warehouse, reading_count, *estimates in result:
        assert reading_count == len(exact[kind, warehouse])
        assert_ranks_within_error(
            estimates, (0.05, 0.5, 0.95), exact[kind, warehouse], error=0.01
        )


def test_alerting_warehouse_estimate_when_cardinality_exceeds_sketch_size(
    spark, tmp_path
):
    high_cardinality_rows = [
        (f"G{i + 20_000 * hour}", 81, at(0), at(3600 * hour))
        for hour in (0, 1)
        for i in range(40_000)
    ]
    sunday_rows = [
        (warehouse, value, at(0), at(-1))
        for warehouse in ("", " ", None)
        for value in (70, 71, 71)
    ]
    data_dir = add_rows(
        tmp_path,
        temperature_history=high_cardinality_rows,
        humidity_history=sunday_rows,
    )
    result = fleet.approx_alerting_warehouses(spark, data_dir)
    expected = {
        (grain, at(-seconds)): (4, 2)
        for grain, seconds in (("hour", 3600), ("day", 86_400), ("week", 604_800))
    }
    expected |= {
        ("hour", at(start)): (40_000, pytest.approx(40_000, rel=0.05))
        for start in (0, 3600)
    }
    expected |= {
        (grain, at(0)): (80_000, pytest.approx(60_000, rel=0.05))
        for grain in ("day", "week")
    }
    assert {row[:2]: row[2:] for row in rows(result)} == expected


def test_noisy_warehouses_finds_heavy_hitters_with_bounded_state_across_batches(
    spark, tmp_path, out
):
    share, exact_counts = 0.05, Counter()
    for batch in range(3):
        warehouses = (
            [f"once {batch} {i}" for i in range(150)]
            + ["steady"] * 40
            + ["" if batch else "early"] * 90
        )
        exact_counts.update(warehouses)
        data_dir = append_messages(
            tmp_path,
            [(warehouse, 81, 0) for warehouse in [*warehouses, None]],
            [("damp", 71, 0), ("dry", 70, 0)],
        )
        heavy_hitters = rows(
            live.approx_noisy_warehouses(spark, data_dir, out.path, share=share)
        )
        simulate_crash_before_commit(out)

    assert (
        spark.read.parquet((out / "counters").path)
        .filter("kind = 'temperature'")
        .count()
        <= 2 / share
    )
    assert {row[1] for row in heavy_hitters} == {"steady", "early", "", "damp"}
    assert heavy_hitters.pop(("humidity", "damp", 3, 3)) == 1
    for _, warehouse, estimate, total_alerts in heavy_hitters:
        assert total_alerts == exact_counts.total()
        assert 0 <= exact_counts[warehouse] - estimate <= share / 2 * total_alerts
