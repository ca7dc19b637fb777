"""Tests for counting the other sensor's readings during an outage."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import pairwise, permutations
from random import Random
from unittest.mock import patch

import pytest

from depotwatch.plans.sensors import faults
from tests.builders import add_rows, at, make_df, rows


def test_counts_only_readings_within_outage_without_broadcast(spark, tmp_path, capsys):
    temperature = [
        ("G1", 75, at(0), at(second)) for second in (0, 3000, 12_000, 15_000)
    ]
    humidity = [
        (site, 65, at(0), at(second))
        for site in ("G1", "G2")
        for second in range(0, 30_000, 3000)
    ]
    data_dir = add_rows(
        tmp_path, temperature_history=temperature, humidity_history=humidity
    )
    with patch.object(faults, "points", wraps=faults.points) as points_spy:
        assert rows(faults.sensor_outages(spark, data_dir)) == {
            ("temperature", "G1", at(3000), at(12_000), 2): 1
        }
    matched_df = points_spy.call_args.args[0].select("kind", "gudang_id", "event_time")
    assert rows(matched_df) == {
        ("humidity", "G1", at(6000)): 1,
        ("humidity", "G1", at(9000)): 1,
    }
    matched_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize(("copies", "joined"), [(3, 4), (4, 2)])
def test_deduplicates_before_join_when_slot_is_skewed(
    spark, tmp_path, monkeypatch, copies, joined
):
    monkeypatch.setattr(faults, "CROWDED_SLOT_ROWS", 3)
    temperature = [("G1", 75, at(0), at(second)) for second in (0, 9000)]
    humidity = [("G1", 65, at(0), at(second)) for second in [3000] + [6000] * copies]
    data_dir = add_rows(
        tmp_path, temperature_history=temperature, humidity_history=humidity
    )
    with patch.object(faults, "points", wraps=faults.points) as points_spy:
        assert rows(faults.sensor_outages(spark, data_dir)) == {
            ("temperature", "G1", at(0), at(9000), 2): 1
        }
    assert points_spy.call_args.args[0].count() == joined


def test_clips_decades_long_interval_to_active_periods(spark):
    def to_epoch_micros(second: int) -> int:
        return int(at(second).timestamp()) * 10**6

    sensor_key = ("humidity", "G1")
    key_schema = "kind string, gudang_id string"
    intervals_df = make_df(
        spark,
        f"{key_schema}, since bigint, until bigint",
        [(*sensor_key, 0, to_epoch_micros(9500))],
    )
    active_periods = [
        (*sensor_key, at(start), at(end))
        for start, end in [(0, 60), (9000, 9900), (20_000, 20_000)]
    ]
    active_periods_df = make_df(
        spark, f"{key_schema}, started_at timestamp, ended_at timestamp", active_periods
    )
    assert rows(faults._clip_to_active_periods(intervals_df, active_periods_df)) == {
        (*sensor_key, to_epoch_micros(0), to_epoch_micros(60)): 1,
        (*sensor_key, to_epoch_micros(9000), to_epoch_micros(9500)): 1,
    }


@pytest.mark.parametrize(("silence", "margin"), [(60, 1), (60, 0), (7, 20), (180, -90)])
def test_outages_with_nulls_duplicates_and_clock_skew(spark, tmp_path, silence, margin):
    silence, margin, rng = (
        timedelta(minutes=silence),
        timedelta(minutes=margin),
        Random(5),
    )
    counts_by_site = {
        "G1": (300, 25),
        "g1": (15, 300),
        "": (25, 25),
        "G2": (10, 0),
        "G3": (1, 10),
        None: (10, 10),
    }
    archives = {"temperature": [], "humidity": []}
    for site, counts in counts_by_site.items():
        for archive, count in zip(archives.values(), counts, strict=True):
            seconds = [
                60 * rng.randrange(1440) + rng.choice([0, 0, 1e-6, -1e-6])
                for _ in range(count)
            ]
            times = [
                at(second) + timedelta(days=rng.choice([0] * 8 + [365, -20_000]))
                for second in seconds
            ]
            archive += [
                (site, rng.choice([70] * 9 + [None]), at(0), time)
                for time in [*times, *times[::3], None]
            ]

    def get_event_times(kind: str, site: str) -> list:
        return sorted(
            {
                time
                for row_site, value, _, time in archives[kind]
                if row_site == site and value and time
            }
        )

    data_dir = add_rows(
        tmp_path, **{f"{kind}_history": archive for kind, archive in archives.items()}
    )
    assert rows(
        faults.sensor_outages(spark, data_dir, silence=silence, margin=margin)
    ) == Counter(
        (
            kind,
            site,
            start,
            end,
            sum(
                start + margin < time < end - margin
                for time in get_event_times(other_kind, site)
            ),
        )
        for kind, other_kind in permutations(archives)
        for site in counts_by_site.keys() - {None}
        for start, end in pairwise(get_event_times(kind, site))
        if end - start > silence
    )


def test_empty_archive_has_no_outages(spark, tmp_path):
    assert faults.sensor_outages(spark, add_rows(tmp_path)).isEmpty()
