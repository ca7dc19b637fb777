"""Tests for the CLI and settings files."""

from __future__ import annotations

import argparse
import re
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from depotwatch import cli
from depotwatch.config import DEFAULTS, SHORT_LABELS, TEMPERATURE
from depotwatch.plans.catalog import JOBS
from tests.builders import add_rows, at, rows


def parse_job_arguments(*argv: str) -> dict:
    options = cli.build_parser().parse_args(["run", *argv])
    return cli.build_job_kwargs(None, JOBS[options.job], options)


def test_every_job_appears_in_list_output_and_readme(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert set(JOBS) <= set(re.findall(r"`(\w+)`", readme))


def test_run_writes_result_for_job_without_output_tables(spark, tmp_path, out, capsys):
    data_dir = add_rows(
        tmp_path,
        temperature_history=[("G1", 70, at(0), at(0)), ("G1", 72, at(0), at(400))],
    )
    argv = [
        "run",
        "rapid_rise_alerts",
        "--data",
        data_dir,
        "--out",
        out.path,
        "--set",
        "rise=2",
        "--set",
        "span=400",
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert list(rows(spark.read.parquet(out.path).select("gudang_id", "rise"))) == [
        ("G1", 2)
    ]
    assert "G1" in capsys.readouterr().out


def test_settings_file_overrides_only_specified_keys(tmp_path):
    settings_file = tmp_path / "site.toml"
    settings_file.write_text(
        'tolerance = 30\nstretch = 60\n[temperature]\nlimit = 25\nbusy_warehouses = ["G100"]\n'
    )
    assert parse_job_arguments(
        "monitor_table_reports", "--data", "in", "--settings", str(settings_file)
    )["settings"] == replace(
        DEFAULTS,
        tolerance=timedelta(seconds=30),
        stretch=timedelta(minutes=1),
        temperature=replace(TEMPERATURE, limit=25, busy_warehouses=("G100",)),
        labels=SHORT_LABELS,
    )


def test_date_without_timezone_is_parsed_as_utc():
    job_kwargs = parse_job_arguments(
        "temperature_forecast", "--data", "in", "--set", "train_until=2025-01-31"
    )
    assert job_kwargs["train_until"] == datetime(2025, 1, 31, tzinfo=UTC)


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        ("offset_gaps", "needs --data"),
        ("offset_gaps --data in --live", "does not take --live"),
        ("offset_gaps --data in --set gap=1", "no parameter gap"),
        ("offset_gaps --data in --set settings.tolerence=1", "no field tolerence"),
        ("offset_gaps --data in --set settings.tolerance=-1", "must not be negative"),
    ],
)
def test_invalid_arguments_raise_descriptive_errors(words, complaint):
    with pytest.raises(argparse.ArgumentError, match=complaint):
        parse_job_arguments(*words.split())
