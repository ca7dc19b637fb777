"""Edge-case rows for every input table: nulls, duplicates, ties, clock skew and boundary timestamps."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from depotwatch.config import DEFAULTS, Sensor
from tests.builders import START, TABLE_SCHEMAS, add_file, add_rows, make_payload

WAREHOUSE_IDS = [
    "A1",
    "a1",
    " A1 ",
    "",
    "Güdang 倉庫 🏭",
    'say "x"\\',
    "W" * 300,
    "None",
]
NEIGHBOUR_IDS = ["N1", "N2", "N3", "N4"]
ARCHIVE_START = datetime(2024, 2, 28, 20, tzinfo=UTC)
TOPIC_START = datetime(2024, 3, 4, 22, tzinfo=UTC)

# Synthetic message payloads, intentionally malformed for testing.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"\xff\xfe{}",
    b'[{"gudang_id": "A1", "FIELD": 99}]',
    b'{"gudang_id": "A1", "FIELD": 99',
    b'{"gudang_id": "A1", "FIELD": 99} and more',
    b"{'gudang_id': 'A1', 'FIELD': 99}",
    b'{"gudang_id": "A\n1", "FIELD": 99}',
    b'{"gudang_id": 17, "FIELD": 99, "timestamp": "2024-03-05 07:00:00+07:00"}',
    b'{"gudang_id": "A1", "FIELD": 99.0, "timestamp": "2024-03-05T00:00:00Z"}',
    b'{"gudang_id": "A1", "FIELD": "99", "timestamp": 1709596800}',
    b'{"gudang_id": "A1", "FIELD": 2147483648, "big": 123456789012345678901234567890}',
    b'{"gudang_id": "A1", "FIELD": 99, "timestamp": "2024-02-30T00:00:00"}',
    b'{"extra": {"FIELD": 99}, "tags": [], "ok": true, "GUDANG_ID": "A1", "gudang_id": null}',
]

_STEP_SECONDS = [
    0,
    1e-6,
    1,
    2,
    5,
    10,
    10.000001,
    60,
    300,
    300.000001,
    600,
    900,
    1800,
    1800.000001,
    3600,
    3600.000001,
    9000,
]
_DELAY_SECONDS = [0, 0, 1, 1, 10, 10.000001, -10, -60, -60.000001, 600, 70_000]


def write_edge_case_tables(output_dir: Path, sample_dir: Path) -> str:
    """Copy the tables in ``sample_dir`` to ``output_dir``, adding a second file of edge-case rows to each."""
    rng = Random(7)
    tables = {
        "reading_outbox": _generate_outbox_rows(rng),
        "warehouses": _generate_warehouses(),
        "limit_changes": _generate_limit_changes(rng),
    }
    tables["stock_lots"] = _generate_lots(rng)
    for sensor in DEFAULTS.sensors:
        tables[f"{sensor.kind}_history"] = [
            *_generate_readings(rng, sensor, ARCHIVE_START),
            *_generate_fault_patterns(sensor),
        ]
        tables[f"{sensor.kind}_topic"] = _generate_messages(rng, sensor)
    for name in TABLE_SCHEMAS:
        add_file(
            output_dir,
            name,
            pq.read_table(
                sample_dir / f"{name}.parquet", columns=TABLE_SCHEMAS[name].split()[::2]
            ),
        )
    return add_rows(output_dir, **tables)


def _generate_readings(rng: Random, sensor: Sensor, start: datetime) -> Iterator[tuple]:
    values = [*range(sensor.limit - 4, sensor.limit + 6)] * 3 + [
        *sensor.valid_range,
        -127,
        999,
        None,
    ]
    for warehouse_id in [*WAREHOUSE_IDS, None]:
        # Seed the intervals by warehouse so both sensors report at nearly the same times and many of their readings join.
        interval_rng = Random(warehouse_id or "0")
        base_time = start
        for _ in range(110):
            base_time = base_time.replace(microsecond=0) + timedelta(
                seconds=interval_rng.choice(_STEP_SECONDS)
            )
            event_time = base_time + timedelta(
                seconds=rng.choice([0, 0, 0, 0, 10, -10, 3])
            )
            arrival_time = event_time + timedelta(seconds=rng.choice(_DELAY_SECONDS))
            invalid_times = [
                None,
                event_time - timedelta(days=8800),
                event_time + timedelta(days=365),
            ]
            row = (
                warehouse_id,
                rng.choice(values),
                arrival_time,
                rng.choice([event_time] * 50 + invalid_times),
            )
            yield from [row] * rng.choice([1] * 8 + [2, 3])
    for epoch_seconds in (-sensor.limit, -100, -40, 0):
        yield "reset clock", sensor.limit + 1, start, datetime(
            1970, 1, 1, tzinfo=UTC
        ) + timedelta(seconds=epoch_seconds)
    num_duplicates = 900 if sensor is DEFAULTS.temperature else 2
    yield from [("A1", sensor.limit + 1, start, start)] * num_duplicates


def _generate_fault_patterns(sensor: Sensor) -> Iterator[tuple]:
    """Yield readings for a stuck sensor and for neighbouring warehouses, with three concurrent limit breaches per adjacent pair."""
    for step in range(10):
        event_time = ARCHIVE_START + step * timedelta(minutes=20)
        yield "stuck", sensor.limit, event_time, event_time
    for index, warehouse_id in enumerate(NEIGHBOUR_IDS):
        for hour in range(3 * index, 3 * index + 6):
            event_time = ARCHIVE_START + timedelta(hours=hour, seconds=index)
            yield warehouse_id, sensor.limit + 1, event_time, event_time


def _generate_messages(rng: Random, sensor: Sensor) -> Iterator[tuple]:
    messages = [
        (arrival_time, make_payload(sensor, warehouse_id, value, event_time))
        for warehouse_id, value, arrival_time, event_time in _generate_readings(
            rng, sensor, TOPIC_START
        )
    ]
    messages += [
        (TOPIC_START, payload and payload.replace(b"FIELD", sensor.field.encode()))
        for payload in MALFORMED_PAYLOADS
    ]
    offset = 2**40 - 500
    for arrival_time, payload in messages:
        offset += rng.choice([1] * 30 + [2, 70_000])
        yield rng.choice([7] * 20 + [0]), offset, arrival_time, payload


def _generate_outbox_rows(rng: Random) -> Iterator[tuple]:
    timestamps = [
        None,
        START,
        START + timedelta(microseconds=1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    for index in range(80):
        sensor_kind = rng.choice(["temperature", "humidity", "Temperature", "pressure"])
        row = (
            -index - 1,
            sensor_kind,
            rng.choice([*WAREHOUSE_IDS, None]),
            rng.choice([None, -5, 81]),
            rng.choice(timestamps),
        )
        yield from [row] * rng.choice([1, 2])


def _generate_warehouses() -> Iterator[tuple]:
    yield from [
        ("A1", "North", "food"),
        ("a1 ", "NORTH ", None),
        ("", None, "medicine"),
        ("mute", "unknown", "all"),
    ]
    yield from [(warehouse_id, "North", "food") for warehouse_id in NEIGHBOUR_IDS]


def _generate_limit_changes(rng: Random) -> Iterator[tuple]:
    for index in range(120):
        row = (
            -index - 1,
            rng.choice(WAREHOUSE_IDS[:4]),
            rng.choice(["temperature", "humidity", "HUMIDITY"]),
            rng.choice([None, 70, 72, 78, 80]),
            ARCHIVE_START + rng.randrange(8) * timedelta(hours=4),
            datetime(2024, 3, 1, tzinfo=UTC)
            + rng.randrange(-2, 2) * timedelta(hours=1),
        )
        yield from [row] * rng.choice([1, 2])


def _generate_lots(rng: Random) -> Iterator[tuple]:
    for index in range(1, 150):
        start_time = rng.choice([ARCHIVE_START, TOPIC_START]) + rng.randrange(
            -2, 12
        ) * timedelta(hours=1)
        end_time = rng.choice(
            [None, *[start_time + timedelta(hours=hours) for hours in (-1, 0, 1, 2, 7)]]
        )
        parent_id = rng.choice(
            [None, -index, -index - 1, -index - 1, -index + 1, -9999]
        )
        goods_type = rng.choice([None, "medicine", "Medicine"])
        yield -index, parent_id, rng.choice(
            [*WAREHOUSE_IDS[:4], None, "mute"]
        ), goods_type, rng.choice([None, 5]), start_time, end_time
