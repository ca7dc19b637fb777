"""Compare each job with its reference SQL query, where one exists, on combined sample and edge-case rows."""

from __future__ import annotations

import pytest

from depotwatch.plans.catalog import JOBS
from depotwatch.plans.sql import sql_path
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if sql_path(job).exists()]
)
def test_job_matches_reference_sql(spark, odd_dir, capsys, name):
    result = JOBS[name](spark, odd_dir)
    assert assert_matches_sql(result, JOBS[name], odd_dir) > 0

    result.explain()
    plan = capsys.readouterr().out
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]
    assert not spark.streams.active
