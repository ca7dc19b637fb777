"""Helpers for comparing a job's result with a DuckDB query, as multisets of rows."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from depotwatch.plans.sql import load_job_sql, with_shared_ctes


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_query(data_dir: Path | str, query: str) -> list[tuple]:
    """Run a query and return its rows. It may reference the shared CTEs, such as ``messages`` and ``history``."""
    return connect(data_dir).execute(with_shared_ctes(query)).fetchall()


def assert_matches_sql(result: DataFrame, job, data_dir: Path | str) -> int:
    """Assert that ``result`` matches the reference SQL for ``job`` run on ``data_dir``. Return the row count."""
    return assert_same_rows(
        result.toArrow(), connect(data_dir).sql(load_job_sql(job)).to_arrow_table()
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> int:
    """Assert that column names, types and rows match, ignoring row order. Floats use a tolerance of 1e-9."""
    actual, expected = _normalize_and_sort(actual), _normalize_and_sort(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows, _format_diff(actual, expected)
    for field, actual_col, expected_col in zip(
        actual.schema, actual.columns, expected.columns, strict=True
    ):
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), _format_diff(
                actual, expected
            )
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=False,
            )
        else:
            assert actual_col.equals(expected_col), _format_diff(actual, expected)
    return actual.num_rows


def _normalize_and_sort(table: pa.Table) -> pa.Table:
    fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def _format_diff(actual: pa.Table, expected: pa.Table) -> str:
    connection = duckdb.connect()
    connection.register("actual", actual)
    connection.register("expected", expected)
    extra = connection.execute(
        "SELECT * FROM actual EXCEPT ALL SELECT * FROM expected LIMIT 3"
    ).fetchall()
    missing = connection.execute(
        "SELECT * FROM expected EXCEPT ALL SELECT * FROM actual LIMIT 3"
    ).fetchall()
    return f"{actual.num_rows} rows for {expected.num_rows}; unexpected: {extra}; missing: {missing}"
