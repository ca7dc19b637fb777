"""Tests for alerts against limits that change while the streams are running."""

from __future__ import annotations

from collections import Counter
from random import Random

from depotwatch.config import TEMPERATURE
from depotwatch.operators.bitemporal import bitemporal_as_of_join
from depotwatch.operators.series import BucketedSeries
from depotwatch.plans.limits import stream_custom_limit_alerts
from depotwatch.storage.tables import materialize
from tests.builders import (
    add_rows,
    at,
    simulate_crash_before_commit,
    list_data_files,
    make_df,
    make_payload,
    rows,
    append_messages,
)


def test_bitemporal_as_of_join_matches_brute_force(spark):
    rng = Random(7)
    facts = [
        (rng.choice("aab"), rng.randrange(40), rng.randrange(40), fact)
        for fact in range(90)
    ]
    probes = {
        (rng.choice("abc"), rng.randrange(-2, 42), rng.randrange(-2, 42))
        for _ in range(400)
    }
    expected = Counter(
        (
            key,
            time,
            known_at,
            max(
                (f for k, t, n, f in facts if k == key and t <= time and n <= known_at),
                default=None,
            ),
        )
        for key, time, known_at in probes
    )
    null_probes = [(None, 50, 50), ("a", None, 50), ("a", 50, None)]
    schema = "key string, at bigint, known_at bigint"
    result = bitemporal_as_of_join(
        BucketedSeries(["key"], "at", 8),
        make_df(spark, schema, [*probes, *null_probes]),
        make_df(spark, f"{schema}, fact int", facts),
    )
    assert rows(result) == expected + Counter((*probe, None) for probe in null_probes)


def test_alerts_use_limit_known_at_arrival_regardless_of_batch_boundaries(
    spark, tmp_path, out
):
    def make_limit_change(change_id, limit, valid_from, recorded_at):
        return change_id, "G1", "temperature", limit, at(valid_from), at(recorded_at)

    def make_message(offset, value, event_second, arrival_second):
        return (
            0,
            offset,
            at(arrival_second),
            make_payload(TEMPERATURE, "G1", value, event_second and at(event_second)),
        )

    def append_and_collect_alerts(**tables):
        result = stream_custom_limit_alerts(
            spark, add_rows(tmp_path, **tables), out.path
        )
        return sorted(
            rows(result.select("kafka_offset", "upper_limit", "change_id")).elements()
        )

    first_batch = [
        make_message(1, 76, 10, 20),
        make_message(2, 76, 9, 20),
        make_message(3, 76, 10, 19),
        make_message(4, 81, None, 30),
    ]
    first_batch += [make_message(5, 75, 10, 20), make_message(6, 77, 50, 60)]
    actual = append_and_collect_alerts(
        temperature_topic=first_batch,
        limit_changes=[make_limit_change(1, 75, 10, 20)] * 2,
    )
    assert actual == [(1, 75, 1), (4, 80, None), (6, 75, 1)]

    simulate_crash_before_commit(out)
    late_change = make_limit_change(2, None, 40, 55)
    backdated_change = make_limit_change(3, 60, 10, 100)
    second_batch = [make_message(7, 61, 11, 100), make_message(8, 81, 41, 100)]
    actual = append_and_collect_alerts(
        temperature_topic=second_batch, limit_changes=[late_change, backdated_change]
    )
    assert actual == [(1, 75, 1), (4, 80, None), (7, 60, 3), (8, 80, 2)]


def test_batch_without_alerts_writes_no_alert_files(spark, tmp_path, out):
    assert stream_custom_limit_alerts(
        spark, append_messages(tmp_path, [("G1", 80, 0)], [("G1", 70, 0)]), out.path
    ).isEmpty()
    assert not list_data_files(out / "limit_alerts")


def test_bitemporal_as_of_join_materializes_only_probes_of_hot_keys(spark):
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    facts = [("busy", time, time, time) for time in range(100)] + [
        ("calm", 1, 1, 1),
        ("calm", 2, 9, 2),
    ]
    probes = [
        ("busy", 70, 50),
        ("calm", 5, 5),
        ("calm", 5, 5),
        ("calm", 5, 9),
        ("new", 5, 5),
    ]
    schema = "key string, at bigint, known_at bigint"
    inputs = make_df(spark, schema, probes), make_df(
        spark, f"{schema}, fact int", facts
    )
    result = bitemporal_as_of_join(
        BucketedSeries(["key"], "at", 8), *inputs, materialize_and_record
    )
    assert rows(result) == Counter(
        [
            ("busy", 70, 50, 50),
            ("calm", 5, 5, 1),
            ("calm", 5, 9, 2),
            ("new", 5, 5, None),
        ]
    )
    assert {key for df in materialized_dfs for key in rows(df.select("key"))} == {
        ("busy",)
    }
