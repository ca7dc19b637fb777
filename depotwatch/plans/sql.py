"""Reference DuckDB queries that define each job's expected output as simply as possible."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).with_name("readings_and_pairs.sql")


def sql_path(job: Callable) -> Path:
    """Return the path of the reference SQL file for ``job``. The file may not exist."""
    return Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")


def load_job_sql(job: Callable) -> str:
    """Load a self-contained query over the input tables that reproduces the output of ``job`` with default settings."""
    return with_shared_ctes(sql_path(job).read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query``."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
