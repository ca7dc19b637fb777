"""Boundary tests for the reports over stored tables, using rows just inside and just outside each threshold."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta
from functools import partial

import pytest

from depotwatch.config import HUMIDITY, LONG_LABELS, TEMPERATURE
from depotwatch.plans import (
    archive,
    climate,
    delivery,
    fleet,
    goods,
    ingest,
    limits,
    monitor,
    sensors,
    status,
)
from tests.builders import START, add_rows, at, make_payload, rows

ONE_MICROSECOND = 0.000001
TODAY = START.date()
YESTERDAY = START.date() - timedelta(days=1)


def make_history_rows(*readings):
    """Build history rows that arrived at ``START`` from (warehouse, value, seconds after ``START``) tuples."""
    return [
        (warehouse, value, START, None if second is None else at(second))
        for warehouse, value, second in readings
    ]


def make_series_rows(*readings):
    """Build history rows for warehouse G1 from (value, seconds after ``START``) tuples."""
    return make_history_rows(*[("G1", *reading) for reading in readings])


def make_topic_rows(sensor, *readings):
    """Build topic rows from (warehouse, value, event second, arrival second) tuples."""
    return [
        (
            0,
            offset,
            at(arrival_second),
            make_payload(sensor, warehouse, value, at(event_second)),
        )
        for offset, (warehouse, value, event_second, arrival_second) in enumerate(
            readings
        )
    ]


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects the selected columns, rounding floats."""

    def run_job(job, columns, temperature=(), humidity=(), **tables):
        data_dir = add_rows(
            tmp_path,
            temperature_history=temperature,
            humidity_history=humidity,
            **tables,
        )
        result_rows = rows(job(spark, data_dir).select(columns.split())).elements()
        return Counter(
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in result_rows
        )

    return run_job


def test_sender_load_peak_uses_tumbling_minute_windows(result_of):
    topic = make_topic_rows(
        TEMPERATURE,
        ("G1", 1, 0, 0),
        ("G1", 1, 59, 0),
        ("G1", 1, 60, 0),
        ("G2", 1, 0, 0),
        (None, 1, 0, 0),
    )
    actual = result_of(
        delivery.sender_load,
        "gudang_id messages peak_per_minute topic_share",
        temperature_topic=topic,
    )
    assert actual == Counter([("G1", 3, 2, 0.75), ("G2", 1, 1, 0.25)])


def test_correction_has_effect_only_when_it_crosses_limit(result_of):
    original_readings = make_series_rows((81, 0), (80, 1), (81, 2), (90, 3))
    topic = make_topic_rows(
        TEMPERATURE,
        ("G1", 80, 0, 9),
        ("G1", 81, 1, 9),
        ("G1", 82, 2, 9),
        ("G1", 90, 3, 9),
    )
    actual = result_of(
        delivery.corrected_readings,
        "first_reading reading effect",
        original_readings,
        temperature_topic=topic,
    )
    assert actual == Counter(
        [(81, 80, "false_alarm"), (80, 81, "missed_alert"), (81, 82, "none")]
    )


def test_reconciliation_counts_duplicates_and_ignores_messages_newer_than_archive(
    result_of,
):
    topic = make_topic_rows(
        TEMPERATURE, ("G1", 70, 0, 0), ("G1", 71, 1, 0), ("G1", 72, 2, ONE_MICROSECOND)
    )
    columns = "messages archived missing surplus"
    duplicates = make_series_rows((70, 0)) * 3
    assert result_of(
        archive.archive_reconciliation, columns, duplicates, temperature_topic=topic
    ) == {(2, 3, 1, 2): 1}


def test_payload_fields_decode_independently(result_of):
    # Synthetic malformed messages.
    payloads = [
        b'{"gudang_id": 7, "suhu": 80.0, "timestamp": "2024-03-04 07:00:01+07:00"}'
    ]
    payloads += [b'{"suhu": 81}', b'{"suhu": 8']
    topic = [(0, offset, START, payload) for offset, payload in enumerate(payloads)]
    actual = result_of(
        ingest.decode_readings, "gudang_id reading event_time", temperature_topic=topic
    )
    assert actual == Counter([("7", None, at(1)), (None, 81, None), (None, None, None)])


def test_throughput_counts_empty_messages_and_buckets_by_second(result_of):
    topic = [
        (0, 0, at(0), b"ab"),
        (0, 1, at(1 - ONE_MICROSECOND), None),
        (0, 2, at(1), b"c"),
        (1, 0, at(3599), b""),
    ]
    columns = "kafka_partition messages payload_bytes peak_per_second topic_share"
    actual = result_of(delivery.partition_throughput, columns, temperature_topic=topic)
    assert actual == Counter([(0, 3, 3, 2, 0.75), (1, 1, 0, 1, 0.25)])


def test_reading_exactly_at_watermark_is_not_late(result_of):
    topics = {
        "temperature_topic": make_topic_rows(
            TEMPERATURE,
            ("G1", 70, 200, 0),
            ("G1", 81, 90, 1),
            ("G1", 70, 90 - ONE_MICROSECOND, 1),
        ),
        "humidity_topic": make_topic_rows(HUMIDITY, ("G1", 60, 100, 0)),
    }
    actual = result_of(
        delivery.watermark_delay_sweep, "late late_high delay_seconds", **topics
    )
    assert actual.total() == 14 and {row for row in actual if row[0]} == {
        (2, 1, 0),
        (2, 1, 5),
        (1, 0, 10),
    }


def test_clock_offset_verdict_uses_lower_median(result_of):
    readings = make_history_rows(
        ("G1", 1, -10), ("G1", None, -11), ("G2", 1, 11), ("G2", 1, None)
    )
    actual = result_of(
        delivery.clock_offsets,
        "gudang_id median_delay_micros ahead behind verdict",
        readings,
    )
    assert actual == Counter(
        [("G1", 10_000_000, 0, 1, "ok"), ("G2", -11_000_000, 1, 0, "ahead")]
    )


def test_outage_exceeds_one_hour_and_ignores_other_readings_in_first_and_last_minute(
    result_of,
):
    temperature = make_series_rows((1, 0), (1, 3600), (1, 7201))
    humidity = make_series_rows((1, 3660), (1, 3661), (1, 3661), (1, 7141))
    actual = result_of(
        sensors.sensor_outages,
        "silent_from silent_until other_readings",
        temperature,
        humidity,
    )
    assert actual == {(at(3600), at(7201), 1): 1}


def test_stuck_sensor_requires_ten_points_spanning_three_hours(result_of):
    runs = [
        ("stuck", 10, 1200),
        ("few", 9, 3600),
        ("brief", 10, 1199),
        ("gaps", 10, 3601),
    ]
    readings = make_history_rows(
        *[
            (warehouse, 75, step * n)
            for warehouse, num_points, step in runs
            for n in range(num_points)
        ]
    )
    assert result_of(sensors.stuck_sensors, "gudang_id ended_at points", readings) == {
        ("stuck", at(10_800), 10): 1
    }


def test_outlier_requires_over_five_deviations_and_ten_daily_readings(result_of):
    readings = make_series_rows(
        *[(75, 0)] * 7, (80, 1), (81, 2), (69, 3)
    ) + make_history_rows(*[("G2", 75, 0)] * 8, ("G2", 99, 1))
    actual = result_of(sensors.reading_outliers, "reading day_median day_mad", readings)
    assert actual == Counter([(81, 75, 0), (69, 75, 0)])


def test_pair_spanning_midnight_uses_temperature_event_date(result_of):
    temperature = make_series_rows((81, -1), (81, -1), (None, 0))
    humidity = make_series_rows((71, 9), (70, 10))
    columns = "event_day pairs critical temperature_only humidity_only safe"
    actual = result_of(status.status_daily_counts, columns, temperature, humidity)
    assert actual == Counter([(YESTERDAY, 2, 2, 0, 0, 0), (TODAY, 2, 0, 0, 1, 1)])


def test_reading_with_null_value_still_joins(result_of):
    temperature = make_series_rows(
        (70, 10), (81, 10 + ONE_MICROSECOND), (80, None)
    ) + make_history_rows((None, None, None))
    actual = result_of(
        status.unpaired_readings,
        "reading is_high reason",
        temperature,
        make_series_rows((None, 0)),
    )
    assert actual == Counter(
        [
            (81, True, "no_partner"),
            (80, False, "no_time"),
            (None, False, "no_warehouse"),
        ]
    )


def test_nearest_humidity_breaks_ties_by_earlier_time_then_higher_value(result_of):
    temperature = make_series_rows((81, 0), (80, 20 + ONE_MICROSECOND))
    humidity = make_series_rows((60, -10), (65, -10), (99, 10))
    actual = result_of(
        status.nearest_humidity, "suhu kelembaban status", temperature, humidity
    )
    assert actual == Counter(
        [(81, 65, LONG_LABELS.temperature_only), (80, None, LONG_LABELS.safe)]
    )


def test_status_is_valid_until_a_reading_changes_it(result_of):
    temperature = make_series_rows((70, 0), (81, 0), (82, 5), (80, 90_000))
    humidity = make_series_rows((71, 7))
    assert result_of(
        status.status_timeline, "valid_from valid_to status", temperature, humidity
    ) == Counter(
        [
            (at(0), at(7), LONG_LABELS.temperature_only),
            (at(7), at(90_000), LONG_LABELS.critical),
            (at(90_000), None, LONG_LABELS.humidity_only),
        ]
    )


def test_incident_spans_gaps_of_up_to_thirty_minutes(result_of):
    temperature = make_series_rows((81, 0), (85, 1800), (82, 3601))
    humidity = make_series_rows((71, 0), (72, 5), (71, 1800), (73, 3600))
    columns = "started_at ended_at pairs peak_suhu peak_kelembaban"
    actual = result_of(status.critical_incidents, columns, temperature, humidity)
    assert actual == Counter(
        [(at(0), at(1800), 3, 85, 72), (at(3601), at(3601), 1, 82, 73)]
    )


def test_ten_worst_warehouses_rank_by_minutes_then_peak_then_id(result_of):
    temperature_readings = [
        *[(warehouse, 81, 0) for warehouse in "ABCDEFGHIZ"],
        ("Z", 81, 60),
        ("Y", 82, 0),
        ("A", 81, 1),
    ]
    humidity = make_history_rows(
        *[(warehouse, 71, second) for warehouse, _, second in temperature_readings]
    )
    actual = result_of(
        status.daily_worst_warehouses,
        "place gudang_id",
        make_history_rows(*temperature_readings),
        humidity,
    )
    assert actual == Counter(enumerate("ZYABCDEFGH", 1))


def test_threshold_sweep_excludes_readings_equal_to_limit(result_of):
    columns = "critical_pairs critical_warehouses suhu_limit kelembaban_limit temperature_alerts"
    temperature = make_series_rows((77, 0), (76, 0), (99, None))
    actual = result_of(
        status.threshold_sweep, columns, temperature, make_series_rows((61, 10))
    )
    assert actual.total() == 336 and {row for row in actual if row[0]} == {
        (2, 1, 75, 60, 3),
        (1, 1, 76, 60, 2),
    }


def test_correlation_requires_thirty_pairs_and_nonzero_variance(result_of):
    cases = [("rising", 30, 2), ("flat", 30, 0), ("few", 29, 2)]
    temperature = make_history_rows(
        *[
            (warehouse, n, 60 * n)
            for warehouse, num_pairs, _ in cases
            for n in range(num_pairs)
        ]
    )
    humidity = make_history_rows(
        *[
            (warehouse, slope * n, 60 * n)
            for warehouse, num_pairs, slope in cases
            for n in range(num_pairs)
        ]
    )
    actual = result_of(
        status.climate_correlation, "gudang_id correlation slope", temperature, humidity
    )
    assert actual == Counter([("rising", 1, 2), ("flat", None, 0)])


def test_episode_records_recovery_only_within_thirty_minutes(result_of):
    readings = make_series_rows((81, 0), (84, 1800), (80, 3600), (82, 4000), (70, 5801))
    actual = result_of(
        climate.excursion_episodes, "started_at points peak recovered_at", readings
    )
    assert actual == Counter([(at(0), 2, 84, at(3600)), (at(4000), 1, 82, None)])


def test_forward_fill_stops_after_thirty_minutes_and_splits_at_midnight(result_of):
    columns = "event_day covered_seconds high_seconds degree_seconds"
    actual = result_of(
        climate.time_above_threshold, columns, make_series_rows((82, -600), (80, 5000))
    )
    assert actual == Counter([(YESTERDAY, 600, 600, 1200), (TODAY, 3000, 1200, 2400)])


def test_rolling_hour_window_excludes_lower_bound(result_of):
    readings = make_series_rows(
        (50, 0), (81, 1), (81, 1), (999, 2), (81, 3600), (77, 3600.5)
    )
    assert result_of(
        climate.rolling_mean_alerts, "event_time readings mean_suhu", readings
    ) == {(at(3600), 3, 81): 1}


def test_resampling_interpolates_gaps_of_up_to_one_hour(result_of):
    readings = make_series_rows((70, 0), (76, 3600), (0, 7201))
    actual = result_of(
        climate.resample_temperature, "grid_time suhu interpolated", readings
    )
    assert actual == Counter((at(600 * n), 70 + n, 0 < n < 6) for n in range(7))


def test_mean_kinetic_temperature_weights_by_hour_not_by_reading(result_of):
    readings = make_series_rows(*[(20, 0)] * 5, (40, 3600), (30, -1))
    expected_kinetic = (
        -10_000
        / math.log((math.exp(-10_000 / 293.15) + math.exp(-10_000 / 313.15)) / 2)
        - 273.15
    )
    actual = result_of(
        climate.mean_kinetic_temperature,
        "week_start hours mean_suhu kinetic_suhu",
        readings,
    )
    assert actual == Counter(
        [
            (TODAY - timedelta(weeks=1), 1, 30, 30),
            (TODAY, 2, 30, round(expected_kinetic, 6)),
        ]
    )


def test_limit_start_is_inclusive_and_latest_recorded_change_applies(result_of):
    entries = [(2, 60, 10, 0), (1, 75, 10, 99), (3, None, 20, 0)]
    changes = [
        (change_id, "G1", "temperature", limit, at(valid_from), at(recorded_at))
        for change_id, limit, valid_from, recorded_at in entries
    ]
    readings = make_series_rows(
        (76, 10 - ONE_MICROSECOND), (77, 10), (75, 11), (80, 20), (81, 20), (82, None)
    )
    actual = result_of(
        limits.custom_limit_alerts,
        "reading upper_limit change_id",
        readings,
        limit_changes=changes,
    )
    assert actual == Counter([(77, 75, 1), (81, 80, 3), (82, 80, None)])


def test_lot_storage_interval_includes_start_and_excludes_end(result_of):
    intervals = [(1, at(0), at(10)), (2, at(10), None), (3, at(11), at(0))]
    lots = [
        (lot_id, None, "G1", None, 1, start, end) for lot_id, start, end in intervals
    ]
    readings = make_series_rows((80, 0), (80, 0), (90, 10))
    actual = result_of(
        goods.lot_exposure,
        "lot_id suhu_count suhu_alerts peak_suhu",
        readings,
        stock_lots=lots,
    )
    assert actual == Counter([(1, 2, 0, 80), (2, 1, 1, 90), (3, 0, 0, None)])


def test_recall_traces_only_downstream_lots(result_of):
    intervals = [
        (1, None, "G1", -9, 0),
        (2, 1, "G1", 0, 1),
        (3, 2, "G2", 1, 2),
        (4, 3, None, 2, 3),
    ]
    lots = [
        (lot_id, parent_id, warehouse, None, 1, at(start), at(end))
        for lot_id, parent_id, warehouse, start, end in intervals
    ]
    critical_pair = make_series_rows((81, 0)), make_series_rows((71, 10))
    actual = result_of(
        goods.lot_recall_trace,
        "lot_id source_lot_id hops",
        *critical_pair,
        stock_lots=lots,
    )
    assert actual == Counter([(2, 2, 0), (3, 2, 1), (4, 2, 2)])


def test_shared_cause_requires_three_common_onsets_in_same_region(result_of):
    alert_seconds = {
        "A": (0, 1801, 3659),
        "B": (1, 1802, 3603),
        "unbroken": (0, 1800, 3659),
        "far": (0, 1801, 3659),
    }
    warehouses = [
        (warehouse, "west" if warehouse == "far" else "east", None)
        for warehouse in alert_seconds
    ]
    readings = make_history_rows(
        *[
            (warehouse, 81, second)
            for warehouse, seconds in alert_seconds.items()
            for second in seconds
        ]
    )
    actual = result_of(
        fleet.shared_cause_groups,
        "gudang_id group_id group_size links",
        readings,
        warehouses=warehouses,
    )
    assert actual == Counter([("A", "A", 2, 1), ("B", "A", 2, 1)])


def test_field_census_infers_types_from_json_literals_and_skips_nested_fields(
    result_of,
):
    # Synthetic malformed messages.
    payloads = [
        b'{"suhu": 80}',
        b'{"suhu": 80.0}',
        b'{"suhu": "80"}',
        b'{"Suhu": {"suhu": 1}}',
        b'[{"suhu": 1}]',
    ]
    topic = [(0, offset, START, payload) for offset, payload in enumerate(payloads)]
    actual = result_of(
        ingest.payload_field_census,
        "field_name json_type messages expected",
        temperature_topic=topic,
    )
    unexpected_fields = [
        ("suhu", "fractional", 1, False),
        ("suhu", "string", 1, False),
        ("Suhu", "object", 1, False),
    ]
    assert actual == Counter([("suhu", "integer", 1, True), *unexpected_fields])


def test_batch_numbering_skips_batches_without_alerts(result_of):
    topic = make_topic_rows(
        TEMPERATURE,
        ("G1", 81, 0, 0),
        (None, 81, 0, 5 - ONE_MICROSECOND),
        ("G1", 80, 0, 5),
        ("G1", 81, 0, 10),
    )
    actual = result_of(
        delivery.alert_batch_headers,
        "batch_time batch_no alerts",
        temperature_topic=topic,
    )
    assert actual == Counter([(at(5), 1, 2), (at(15), 2, 1)])


def test_watermark_requires_both_topics_and_is_monotonic(result_of):
    topics = {
        "temperature_topic": make_topic_rows(
            TEMPERATURE, ("G1", 1, 50, 59), ("G1", 1, 0, 120)
        ),
        "humidity_topic": make_topic_rows(
            HUMIDITY, ("G1", 1, 50, 60), ("G1", 1, 99, 120)
        ),
    }
    actual = result_of(
        delivery.watermark_progress, "minute_start watermark slower", **topics
    )
    assert actual == Counter(
        [
            (at(0), None, "humidity"),
            (at(60), at(40), "none"),
            (at(120), at(40), "temperature"),
        ]
    )


def test_drift_requires_excess_above_twenty_four_and_floors_excess_at_zero(result_of):
    readings = make_series_rows(
        *[(value, 3600 * hour) for hour, value in enumerate([70] * 24 + [60, 95, 72])]
    )
    actual = result_of(
        sensors.temperature_drift, "hour_median baseline excess drifting", readings
    )
    assert actual == Counter(
        [(60, 70, 0, False), (95, 70, 24, False), (72, 70, 25, True)]
    )


def test_misspelled_id_is_reported_unlisted_and_registered_warehouse_silent(result_of):
    readings = make_history_rows((" g1 ", 1, 0), ("G2", None, None))
    warehouses = [("G1", None, None), ("G2", None, None)]
    actual = result_of(
        fleet.registry_coverage,
        "gudang_id state likely_id",
        readings,
        warehouses=warehouses,
    )
    assert actual == Counter(
        [
            (" g1 ", "unlisted", "G1"),
            ("G1", "silent", None),
            ("G2", "temperature_only", None),
        ]
    )


def test_alerts_with_null_warehouse_roll_up_as_unknown(result_of):
    readings = make_history_rows(
        ("G1", 81, 0), ("G1", 80, 0), ("G1", None, 0), (None, 81, None)
    )
    columns = "grain region_name goods_class readings alerts alerting_warehouses"
    assert result_of(
        fleet.region_alert_rollup, columns, readings, warehouses=[("G1", "east", None)]
    ) == Counter(
        [
            ("region_goods", "east", "unknown", 2, 1, 1),
            ("region_goods", "unknown", "unknown", 1, 1, 0),
            ("region", "east", "all", 2, 1, 1),
            ("region", "unknown", "all", 1, 1, 0),
            ("goods", "all", "unknown", 3, 2, 1),
            ("total", "all", "all", 3, 2, 1),
        ]
    )


def test_pair_spanning_restart_is_written_once_by_second_run(result_of):
    topics = {
        "temperature_topic": make_topic_rows(TEMPERATURE, ("G1", 81, -10, 0)),
        "humidity_topic": make_topic_rows(HUMIDITY, ("G1", 71, 0, 0)),
    }
    actual = result_of(
        partial(monitor.monitor_resume_after_stop, stop_at=START),
        "feed run_no",
        **topics,
    )
    assert actual == Counter([("temperature", 1), ("humidity", 2), ("combined", 2)])
