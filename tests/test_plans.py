"""Tests for how often jobs scan their inputs."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import udf

from depotwatch.config import TEMPERATURE
from depotwatch.plans.archive import history_compaction
from depotwatch.plans.delivery import lateness
from depotwatch.plans.monitor import monitor_curated_tables
from depotwatch.storage.folders import Folder
from tests.builders import add_rows, at, make_payload, append_messages


@pytest.fixture
def rows_read_from(spark, monkeypatch):
    """Return a function that starts counting the rows read from Parquet files under a folder."""

    def track_reads(folder: Folder) -> Accumulator:
        rows_read = spark.sparkContext.accumulator(0)
        original_parquet = DataFrameReader.parquet
        count_row_udf = udf(
            lambda: rows_read.add(1) or True, "boolean"
        ).asNondeterministic()

        def read_and_count(reader: DataFrameReader, *paths: str) -> DataFrame:
            df = original_parquet(reader, *paths)
            return (
                df.filter(count_row_udf())
                if any(path.startswith(folder.path) for path in paths)
                else df
            )

        monkeypatch.setattr(DataFrameReader, "parquet", read_and_count)
        return rows_read

    return track_reads


@pytest.mark.parametrize(
    "job", [lateness.late_readings, lateness.watermark_delay_sweep]
)
def test_each_topic_is_decoded_once(spark, tmp_path, capsys, job):
    with patch.object(
        lateness, "materialize", wraps=lateness.materialize
    ) as materialize_spy:
        result_df = job(
            spark, append_messages(tmp_path, [("G1", 81, 0)], [("G1", 71, 0)])
        )
    for df in [*(call.args[0] for call in materialize_spy.call_args_list), result_df]:
        df.explain("formatted")
    schemas = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert sum("payload" in schema for schema in schemas) == 2


@pytest.mark.parametrize(
    "rows_per_file", [4, 10], ids=["several files a day", "one file a day"]
)
def test_compaction_scans_appends_once_to_count_and_once_to_copy(
    spark, tmp_path, out, rows_read_from, rows_per_file
):
    readings = [(f"G{i}", 75, at(0), at(i)) for i in range(10)]
    data_dir = add_rows(tmp_path, temperature_history=readings)
    rows_read = rows_read_from(out / "appends")
    history_compaction(spark, data_dir, out.path, rows_per_file=rows_per_file)
    assert rows_read.value == 2 * len(readings)


def test_report_step_scans_new_readings_at_most_twice_and_earlier_readings_once(
    spark, tmp_path, out, rows_read_from
):
    first_day, second_day = (
        [
            (
                day,
                second,
                at(86_400 * day),
                make_payload(TEMPERATURE, "G1", 75, at(second)),
            )
            for second in range(size)
        ]
        for day, size in enumerate([10, 3])
    )
    data_dir = add_rows(tmp_path, temperature_topic=first_day + second_day)
    rows_read = rows_read_from(out / "readings")
    monitor_curated_tables(spark, data_dir, out.path)
    assert rows_read.value == len(first_day) + (2 * len(second_day) + len(first_day))
