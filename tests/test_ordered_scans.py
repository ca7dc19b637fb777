"""Compare operators that bucket each key's rows with plain Python reference implementations."""

from __future__ import annotations

import statistics
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, when

from depotwatch.config import DEFAULTS
from depotwatch.functions.folds import max_agg, count_if_agg, total
from depotwatch.operators.alarms import throttle_alerts
from depotwatch.operators.medians import (
    lower_median,
    lower_median_in_bins,
    value_counts,
    with_median,
)
from depotwatch.operators.nearby import RangeWindow, with_trailing_min
from depotwatch.operators.ranges import aggregate_ranges
from depotwatch.operators.rows import repeat_rows
from depotwatch.operators.series import BucketedSeries, time_bucket_width
from depotwatch.operators.sessions import sessionize
from depotwatch.streaming.tuning import session_options
from tests.builders import at, make_df, rows

POINT_SCHEMA = "key string, at bigint, value int"
ONE_MICROSECOND = timedelta(microseconds=1)

_random = Random(3)
SERIES_BY_KEY = {
    key: [
        (ts, _random.choice([1, 1, 1, 2, 9]))
        for ts in sorted(_random.sample(range(-100, 100), size))
    ]
    for key, size in (("dense", 150), ("sparse", 12), ("", 1))
}
POINTS = [
    (key, ts, value)
    for key, key_points in SERIES_BY_KEY.items()
    for ts, value in key_points
]


def values(key: str, first: int = -1000, last: int = 1000) -> list[int]:
    return [value for ts, value in SERIES_BY_KEY.get(key, []) if first <= ts <= last]


def split(key_points: list[tuple], is_same_group) -> list[list[tuple]]:
    groups = []
    for point in key_points:
        if not groups or not is_same_group(groups[-1][-1], point):
            groups.append([])
        groups[-1].append(point)
    return groups


@pytest.fixture
def points(spark):
    return make_df(spark, POINT_SCHEMA, POINTS)


@pytest.fixture(params=[1, 7, 1000], ids="stretch {}".format)
def series(request):
    return BucketedSeries(["key"], "at", request.param)


def test_running_totals(points, series):
    result_df = series.running(
        points.union(points),
        {"sum": total("value")},
        own={"here": count_if_agg()},
        inclusive=False,
    )
    assert rows(result_df) == Counter(
        (key, ts, 2 * sum(values(key, last=ts - 1)) or None, 2) for key, ts, _ in POINTS
    )


def test_as_of_preserves_all_probe_rows(spark, points, series):
    probes = [
        (key, ts)
        for key in (*SERIES_BY_KEY, "unknown", None)
        for ts in (*range(-110, 110, 3), 1, None)
    ]
    result_df = series.as_of(
        make_df(spark, "key string, at bigint", probes), points, {"sum": total("value")}
    )
    assert rows(result_df) == Counter(
        (key, ts, None if ts is None else sum(values(key, last=ts)) or None)
        for key, ts in probes
    )


def test_with_previous_and_with_next(points, series):
    expected_previous, expected_next = [], []
    for key, key_points in SERIES_BY_KEY.items():
        timestamps = [None, None, *[ts for ts, _ in key_points], None]
        expected_previous += [
            (key, *timestamps[i : i + 3]) for i in range(len(key_points))
        ]
        expected_next += [
            (key, *timestamps[i + 2 : i + 4]) for i in range(len(key_points))
        ]
    assert rows(
        series.with_previous(points, 2).select(
            "key", "previous2.at", "previous.at", "at"
        )
    ) == Counter(expected_previous)
    assert rows(series.with_next(points).select("key", "at", "next.at")) == Counter(
        expected_next
    )


def test_runs(points, series):
    expected = []
    for key, key_points in SERIES_BY_KEY.items():
        runs = split(
            key_points,
            lambda last, point: last[1] == point[1] and point[0] - last[0] <= 9,
        )
        for run, next_start in zip(
            runs, [*[run[0][0] for run in runs[1:]], None], strict=True
        ):
            expected.append(
                (key, run[0][1], run[0][0], run[-1][0], next_start, len(run))
            )
    result_df = series.runs(
        points, same="value", folds={"points": count_if_agg()}, max_gap=9
    )
    assert rows(
        result_df.select("key", "value", "first", "last", "following", "points")
    ) == Counter(expected)


def test_bucket_width_shrinks_with_more_shuffle_partitions(spark):
    assert time_bucket_width(spark) * ONE_MICROSECOND == timedelta(hours=6)
    with session_options(spark, {"spark.sql.shuffle.partitions": "10080"}):
        assert time_bucket_width(spark) * ONE_MICROSECOND == timedelta(minutes=1)


@pytest.mark.parametrize("stretch", [ONE_MICROSECOND, 25 * ONE_MICROSECOND, None])
def test_range_window_sums_and_nearest_rows(points, stretch):
    window = RangeWindow(["key"], 5 * ONE_MICROSECOND, stretch)
    nine_or_null = when(col("value") == 9, 9)
    result_df = window.measure(
        points,
        wide=window.total("value"),
        narrow=window.total("value", within=2 * ONE_MICROSECOND),
        before=window.latest(nine_or_null)["at"],
        after=window.soonest(nine_or_null)["at"],
    )
    expected = []
    for key, ts, value in POINTS:
        matches = [
            other_ts
            for other_ts, other_value in SERIES_BY_KEY[key]
            if other_value == 9 and abs(other_ts - ts) <= 5
        ]
        sums = [sum(values(key, ts - radius, ts + radius)) for radius in (5, 2)]
        before = max((other_ts for other_ts in matches if other_ts <= ts), default=None)
        after = min((other_ts for other_ts in matches if other_ts >= ts), default=None)
        expected.append((key, ts, value, *sums, before, after))
    assert rows(result_df) == Counter(expected)


def test_trailing_min(points):
    assert rows(
        with_trailing_min(points, ["key"], 3 * ONE_MICROSECOND, "least", col("value"))
    ) == Counter(
        (key, ts, value, min(values(key, ts - 3, ts - 1), default=None))
        for key, ts, value in POINTS
    )


def test_sessionize(spark):
    events_df = make_df(
        spark,
        "key string, event_time timestamp",
        [(key, at(ts)) for key, ts, _ in POINTS] * 2,
    )
    assert rows(
        sessionize(
            events_df, ["key"], timedelta(seconds=2), {"moments": count_if_agg()}
        )
    ) == Counter(
        (key, at(session[0][0]), at(session[-1][0]), 2 * len(session))
        for key, key_points in SERIES_BY_KEY.items()
        for session in split(key_points, lambda last, point: point[0] - last[0] <= 2)
    )


def test_aggregate_ranges(spark, points):
    rng, bounds = Random(5), range(-110, 110)
    ranges = [
        (
            range_id,
            rng.choice([*SERIES_BY_KEY, "unknown", None]),
            rng.choice(bounds),
            rng.choice([*bounds, *[None] * 30]),
        )
        for range_id in range(400)
    ]
    result_df = aggregate_ranges(
        BucketedSeries(["key"], "at", 7),
        make_df(spark, "number int, key string, start bigint, end bigint", ranges),
        "number",
        points,
        {"sum": total("value"), "peak": max_agg("value")},
    )
    values_by_range = {
        range_id: values(key, start, 1000 if end is None else end - 1)
        for range_id, key, start, end in ranges
        if key is not None and (end is None or start < end)
    }
    assert rows(result_df) == Counter(
        (range_id, sum(matches) or None, max(matches, default=None))
        for range_id, matches in values_by_range.items()
    )


def test_medians(spark):
    rng = Random(6)
    groups = {
        size: [rng.randrange(-30, 30) for _ in range(size)]
        for size in (1, 2, 3, 10, 101, 400)
    }
    df = make_df(
        spark,
        "key int, value bigint",
        [(key, value) for key, group in groups.items() for value in group],
    )
    counts_df = value_counts(df, "key", "value")
    expected_lower = Counter(
        (key, statistics.median_low(group)) for key, group in groups.items()
    )
    assert rows(lower_median(counts_df, ["key"], "value")) == expected_lower
    assert (
        rows(lower_median_in_bins(counts_df, ["key"], "value", bin_width=7))
        == expected_lower
    )
    medians_df = with_median(counts_df, ["key"], "value", "median").select(
        "key", "median"
    )
    assert set(rows(medians_df)) == {
        (key, statistics.median(group)) for key, group in groups.items()
    }


def test_throttle_alerts(points):
    expected = []
    for key, key_points in SERIES_BY_KEY.items():
        last_emitted_ts, suppressed_count = None, 0
        for ts, value in key_points:
            if last_emitted_ts is None or ts - last_emitted_ts >= 15:
                expected.append((key, ts, value, suppressed_count))
                last_emitted_ts, suppressed_count = ts, 0
            else:
                suppressed_count += 1
    alerts_df = points.selectExpr(
        "'temperature' as kind", "key as gudang_id", "at", "value as reading"
    )
    throttled_df = throttle_alerts(
        alerts_df, 15 * ONE_MICROSECOND, replace(DEFAULTS, stretch=7 * ONE_MICROSECOND)
    )
    assert rows(
        throttled_df.select("gudang_id", "at", "reading", "held_back")
    ) == Counter(expected)


def test_repeat_rows(spark):
    counts_df = make_df(
        spark,
        "key string, copies bigint",
        [("none", 0), ("one", 1), ("even", 8), (None, 11)],
    )
    assert rows(repeat_rows(counts_df, "copies", piece=4)) == {
        ("one",): 1,
        ("even",): 8,
        (None,): 11,
    }
