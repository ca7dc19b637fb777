"""Tests for idempotent table writes and job working directories."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotwatch.storage.folders import resolve_job_folder, get_shared_folder
from depotwatch.storage.tables import (
    MergeTable,
    PartialAggregateTable,
    Table,
    materialize,
)
from tests.builders import list_data_files, make_df, rows

SUMS_SCHEMA = "key string, amount bigint, day int"


def added(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return (
        stored.unionByName(incoming)
        .groupBy("key", "day")
        .agg(F.sum("amount").alias("amount"))
        .filter("amount <> 0")
    )


@pytest.fixture
def sums(spark, out):
    table = MergeTable(out / "sums", SUMS_SCHEMA, "day")
    table.merge(make_df(spark, SUMS_SCHEMA, [("a", 1, 1), ("a", 2, 2)]), added, "first")
    return table


def test_merge_is_idempotent_and_preserves_unaffected_partitions(spark, sums):
    files_before = list_data_files(sums.folder / "day=1")
    for label in ("first", "second", "second"):
        sums.merge(
            make_df(spark, SUMS_SCHEMA, [("a", 10, 2), ("b", 5, 3)]), added, label
        )
    assert sorted(rows(sums.read()).elements()) == [
        ("a", 1, 1),
        ("a", 12, 2),
        ("b", 5, 3),
    ]
    assert list_data_files(sums.folder / "day=1") == files_before


def test_merge_can_empty_partition(spark, sums):
    sums.merge(make_df(spark, SUMS_SCHEMA, [("a", -2, 2)]), added)
    assert rows(sums.read()) == {("a", 1, 1): 1}


@pytest.mark.parametrize(
    "copied", ["false", "day = 1", "true"], ids=["nothing", "half", "all"]
)
def test_interrupted_merge_recovers_on_retry(spark, sums, monkeypatch, copied):
    def replace_then_fail(table: Table, staged_df: DataFrame) -> None:
        Table.replace(table, staged_df.filter(copied))
        raise ConnectionError

    incoming_df = make_df(spark, SUMS_SCHEMA, [("a", 10, 1), ("a", 10, 2)])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(MergeTable, "replace", replace_then_fail)
        sums.merge(incoming_df, added, "second")
    sums.merge(incoming_df, added, "second")
    assert sorted(rows(sums.read()).elements()) == [("a", 11, 1), ("a", 12, 2)]


def test_scratch_cleanup_preserves_existing_files(out):
    (out / "kept.txt").write_bytes("ünchanged".encode())
    with out.scratch("work") as scratch_folder:
        scratch_folder.create()
    assert out.names() == ["kept.txt"]
    assert (out / "kept.txt").read_text() == "ünchanged"


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_job_folder(spark, None, "job").path.startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)


def test_partial_aggregates_are_consistent_across_replays_and_compactions(
    spark, out, monkeypatch
):
    monkeypatch.setattr("depotwatch.storage.tables.PARTS_PER_COMPACTION", 2)
    table = PartialAggregateTable(
        out,
        spark.range(0).schema,
        lambda partials_df: partials_df.selectExpr("sum(id) as id"),
    )
    assert table.read().first().id is None
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.add(spark.sql(f"select {10**batch_id}L as id"), batch_id)
    assert table.read().first().id == 11_111
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "batches-0-3",
        "batches-4-4",
    }
