"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from depotwatch.plans import (
    archive,
    climate,
    delivery,
    fleet,
    goods,
    ingest,
    limits,
    live,
    models,
    monitor,
    sensors,
    status,
)

JOB_MODULES = (
    monitor,
    ingest,
    archive,
    delivery,
    sensors,
    status,
    climate,
    limits,
    goods,
    fleet,
    live,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
