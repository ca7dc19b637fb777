"""Tests for decoding and encoding message payloads."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from depotwatch.config import TEMPERATURE
from depotwatch.functions.payload import encode_payload
from depotwatch.operators.readings import filter_complete, decode, threshold_alerts
from depotwatch.sources.tables import read_sensor_messages
from tests.builders import READING_SCHEMA, make_df, make_payload, rows
from tests.odd_tables import WAREHOUSE_IDS

NOON = datetime(2025, 5, 22, 12, 0, 1, tzinfo=UTC)
MALFORMED = (None, None, None, False)


def make_body(
    site: str = '"G1"', value: str = "85", time: str = '"2025-05-22T12:00:01"'
) -> bytes:
    return f'{{"gudang_id": {site}, "suhu": {value}, "timestamp": {time}}}'.encode()


# Synthetic payloads, many of them intentionally invalid.
CASES = {
    "usual": (make_body(), ("G1", 85, NOON, True)),
    "fraction": (
        make_body(time='"2025-05-22T12:00:01.25"'),
        ("G1", 85, NOON.replace(microsecond=250_000), True),
    ),
    "nanoseconds": (
        make_body(time='"2025-05-22T12:00:01.000001999"'),
        ("G1", 85, NOON.replace(microsecond=1), True),
    ),
    "space": (make_body(time='"2025-05-22 12:00:01"'), ("G1", 85, NOON, True)),
    "zulu": (make_body(time='"2025-05-22T12:00:01Z"'), ("G1", 85, NOON, True)),
    "offset": (make_body(time='"2025-05-22T19:00:01+07:00"'), ("G1", 85, NOON, True)),
    "no seconds": (
        make_body(time='"2025-05-22T12:00"'),
        ("G1", 85, NOON.replace(second=0), True),
    ),
    "impossible date": (
        make_body(time='"2025-02-30T12:00:01"'),
        ("G1", 85, None, True),
    ),
    "date only": (make_body(time='"2025-05-22"'), ("G1", 85, None, True)),
    "time as number": (make_body(time="2025"), ("G1", 85, None, True)),
    "time as word": (make_body(time='"now"'), ("G1", 85, None, True)),
    "negative": (make_body(value="-127"), ("G1", -127, NOON, True)),
    "largest": (make_body(value="2147483647"), ("G1", 2**31 - 1, NOON, True)),
    "too large": (make_body(value="2147483648"), ("G1", None, NOON, True)),
    "whole fraction": (make_body(value="80.0"), ("G1", None, NOON, True)),
    "quoted": (make_body(value='"85"'), ("G1", None, NOON, True)),
    "boolean": (make_body(value="true"), ("G1", None, NOON, True)),
    "nested value": (make_body(value='{"suhu": 85}'), ("G1", None, NOON, True)),
    "listed value": (make_body(value="[85]"), ("G1", None, NOON, True)),
    "numeric id": (make_body(site="17"), ("17", 85, NOON, True)),
    "empty id": (make_body(site='""'), ("", 85, NOON, True)),
    "escaped id": (make_body(site=r'" \"é\\"'), (' "é\\', 85, NOON, True)),
    "other order": (b'{"x": 1,\n"suhu":85,"gudang_id":"G1"}', ("G1", 85, None, True)),
    "other case": (b'{"Gudang_id": "G1", "SUHU": 85}', (None, None, None, True)),
    "leading zero": (make_body(value="085"), MALFORMED),
    "single quotes": (make_body().replace(b'"', b"'"), MALFORMED),
    "raw line break": (make_body(site='"G\n1"'), MALFORMED),
    "cut off": (make_body()[:-1], MALFORMED),
    "trailing text": (make_body() + b"]", MALFORMED),
    "two objects": (make_body() + b"," + make_body(), MALFORMED),
    "array": (b"[" + make_body() + b"]", MALFORMED),
    "not utf-8": (make_body().replace(b"G1", b"G\xff"), MALFORMED),
    "empty": (b"", MALFORMED),
    "null": (None, MALFORMED),
}


@pytest.fixture(scope="module")
def decoded(spark):
    """Decode each case as is and with a leading space, which bypasses the fast path for the standard layout."""
    messages = [
        (name, payload and prefix + payload)
        for name, (payload, _) in CASES.items()
        for prefix in (b"", b" ")
    ]
    readings_df = decode(
        make_df(spark, "name string, payload binary", messages), TEMPERATURE
    )
    return rows(
        readings_df.select("name", "gudang_id", "reading", "event_time", "well_formed")
    )


@pytest.mark.parametrize("name", CASES)
def test_decoding(decoded, name):
    assert [row[1:] for row in decoded.elements() if row[0] == name] == [
        CASES[name][1]
    ] * 2


def test_encoding_matches_producer_format_and_round_trips(spark):
    sensor = replace(TEMPERATURE, field="temp.c")
    times = [
        None,
        NOON,
        NOON.replace(microsecond=10),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    ]
    readings = [
        (site, value, time)
        for site in [*WAREHOUSE_IDS, "\t\n", None]
        for value in (None, -1)
        for time in times
    ]
    encoded_df = make_df(spark, READING_SCHEMA, readings).select(
        encode_payload(sensor).cast("binary").alias("payload")
    )

    payloads = Counter(
        json.dumps(json.loads(payload)).encode()
        for (payload,) in rows(encoded_df).elements()
    )
    assert payloads == Counter(make_payload(sensor, *reading) for reading in readings)
    assert rows(
        decode(encoded_df, sensor).select("gudang_id", "reading", "event_time")
    ) == Counter(readings)


def test_filters_do_not_duplicate_json_parsing(spark, odd_dir, capsys):
    def count_json_parses(df) -> int:
        df.explain()
        return capsys.readouterr().out.count("from_json")

    readings_df = decode(read_sensor_messages(spark, odd_dir, TEMPERATURE), TEMPERATURE)
    assert (
        count_json_parses(filter_complete(threshold_alerts(readings_df, TEMPERATURE)))
        == count_json_parses(readings_df)
        > 0
    )


def test_fast_path_uses_whole_stage_codegen(spark, odd_dir, capsys):
    decode(
        read_sensor_messages(spark, odd_dir, TEMPERATURE), TEMPERATURE, "+07:00"
    ).explain()
    fast_path_nodes = [
        node
        for node in capsys.readouterr().out.splitlines()
        if "substring_index" in node
    ]
    assert fast_path_nodes
    assert all(
        node.lstrip(" +-").startswith("*(") and "from_json" not in node
        for node in fast_path_nodes
    )


def test_distinguishes_replacement_character_in_id_from_invalid_utf8(spark):
    # Synthetic invalid UTF-8: lone continuation byte, truncated sequence, overlong encoding, surrogate, above U+10FFFF.
    invalid_ids = [
        b"\x80",
        b"\xe2\x82",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\xf4\x90\x80\x80",
    ]
    valid_ids = ["\ufffd", "\uffff", "\U0010ffff", "a,b:c"]
    messages = [
        (make_body().replace(b"G1", site),)
        for site in [*invalid_ids, *map(str.encode, valid_ids)]
    ]
    readings_df = decode(
        make_df(spark, "payload binary", messages).repartition(2), TEMPERATURE
    )
    expected = Counter(
        [MALFORMED] * len(invalid_ids) + [(site, 85, NOON, True) for site in valid_ids]
    )
    assert (
        rows(readings_df.select("gudang_id", "reading", "event_time", "well_formed"))
        == expected
    )
