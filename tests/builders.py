"""Helpers for building small test inputs and inspecting job output."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from depotwatch.config import DEFAULTS, Sensor
from depotwatch.sources.tables import MESSAGE_SCHEMA, SCHEMAS
from depotwatch.storage.folders import Folder

START = datetime(2024, 3, 4, tzinfo=UTC)
READING_SCHEMA = "gudang_id string, reading int, event_time timestamp"
TABLE_SCHEMAS = {
    **SCHEMAS,
    **{f"{sensor.kind}_topic": MESSAGE_SCHEMA for sensor in DEFAULTS.sensors},
    **{
        f"{sensor.kind}_history": f"gudang_id string, {sensor.field} int, kafka_timestamp timestamp, event_time timestamp"
        for sensor in DEFAULTS.sensors
    },
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = count(10**9)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_df(spark: SparkSession, schema: str, data: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from the given tuples."""
    return spark.createDataFrame(_to_arrow_table(schema, data))


def rows(df: DataFrame) -> Counter:
    """Collect ``df`` as a multiset of tuples, with timezone-aware timestamps."""
    return Counter(
        zip(*[column.to_pylist() for column in df.toArrow().columns], strict=True)
    )


def make_payload(
    sensor: Sensor,
    warehouse_id: str | None,
    value: int | None,
    event_time: datetime | None,
) -> bytes:
    """Build a JSON message payload in the producers' format."""
    timestamp = event_time and event_time.replace(tzinfo=None).isoformat()
    return json.dumps(
        {"gudang_id": warehouse_id, sensor.field: value, "timestamp": timestamp}
    ).encode()


def add_rows(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append one file to each named table in ``data_dir``. Missing tables are created, empty if no rows are given."""
    for name, schema in TABLE_SCHEMAS.items():
        if name in tables or not (data_dir / f"{name}.parquet").exists():
            add_file(data_dir, name, _to_arrow_table(schema, tables.get(name, [])))
    return str(data_dir)


def add_file(data_dir: Path, table_name: str, data: pa.Table) -> None:
    """Add one file to a table atomically, so that a running stream never reads a partial file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(data, table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"part-{next(_id_counter)}.parquet")


def append_messages(
    data_dir: Path, temperature: Iterable[tuple] = (), humidity: Iterable[tuple] = ()
) -> str:
    """Append messages to the topic tables, each given as (warehouse ID, value, seconds after ``START``)."""
    topics = {
        f"{sensor.kind}_topic": [
            (
                0,
                next(_id_counter),
                at(seconds),
                make_payload(sensor, warehouse_id, value, at(seconds)),
            )
            for warehouse_id, value, seconds in readings
        ]
        for sensor, readings in zip(
            DEFAULTS.sensors, (temperature, humidity), strict=True
        )
    }
    return add_rows(data_dir, **topics)


def list_data_files(folder: Folder) -> set[str]:
    """List the Parquet files under ``folder``. Spark gives every file a unique name, so rewrites are detectable."""
    return {
        str(file) for file in Path(folder.path).rglob("*.parquet") if file.is_file()
    }


def simulate_crash_before_commit(output_dir: Folder) -> None:
    """Delete each stream's latest checkpoint commit, leaving its last batch written but uncommitted."""
    commit_dirs = list(Path(output_dir.path).glob("checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _to_arrow_table(schema: str, data: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in data], arrow_schema
    )
