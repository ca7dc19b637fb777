"""Tests for sharding with jump consistent hashing, checked against the published algorithm."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from depotwatch.llm.queries import shard_manifest
from depotwatch.llm.sharding import (
    LCG_MULTIPLIER,
    assign_shards,
    jump_hash,
    find_shard_moves,
    write_shards,
)
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    records,
    read_sample_rows,
    with_conflicting_columns,
)


def jump_consistent_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * LCG_MULTIPLIER + 1) % 2**64
        next_shard = int((shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows: list[dict]) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_for_extreme_seeds_and_shard_counts(spark):
    rng = Random(1)
    shard_counts = [1, 2, 3, 40, 41, 1000, 2**31 - 1]
    seeds = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *[rng.randrange(-(2**63), 2**63) for _ in range(1000)],
    ]
    seeds_df = make_df(spark, "seed bigint", [(seed,) for seed in seeds])
    for seed, *shards in seeds_df.select(
        "seed", *[jump_hash(col("seed"), count) for count in shard_counts]
    ).collect():
        assert shards == [jump_consistent_hash(seed, count) for count in shard_counts]


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved_rows = records(find_shard_moves(spark.range(20_000).toDF("doc_id"), 9, 10))
    assert {row["new_shard"] for row in moved_rows} == {9}
    assert 1800 < len(moved_rows) < 2200


def test_null_and_duplicate_ids_get_unique_slots(spark):
    corpus = [*enumerate(EDGE_CASE_TEXTS), *[(None, "no id")] * 3, *[(5, "again")] * 4]
    result = records(
        assign_shards(
            with_conflicting_columns(make_documents_df(spark, corpus)).withColumn(
                "slot", lit("x")
            ),
            3,
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(corpus)
    assert (
        len({(row["doc_id"], row["shard"]) for row in result})
        == len(EDGE_CASE_TEXTS) + 1
    )
    assert_contiguous_slots(result)
    assert records(assign_shards(make_documents_df(spark, []), 3)) == []


def test_hot_key_maps_to_one_shard_and_slots_are_independent_of_partitioning(
    spark, out
):
    docs = spark.range(3000).selectExpr(
        "id as doc_id", "if(id % 3 = 0, 'hub', string(id)) as source"
    )
    sharded_df = assign_shards(docs, 4, key="source")
    write_shards(assign_shards(docs.repartition(7), 4, key="source"), out.path)
    written_rows = records(
        spark.read.parquet(out.path).select(*sharded_df.columns).orderBy("doc_id")
    )
    assert written_rows == records(sharded_df.orderBy("doc_id"))
    assert len({row["shard"] for row in written_rows if row["source"] == "hub"}) == 1
    assert_contiguous_slots(written_rows)


def test_rejects_zero_shards():
    with pytest.raises(ValueError, match="shards"):
        jump_hash(None, 0)


def test_manifest_matches_sample_documents(spark, samples, capsys):
    result = shard_manifest(spark, str(samples / "sf0.01"))
    assert not [
        operator
        for operator in ("Python", "Arrow", "SinglePartition")
        if operator in get_physical_plan(result, capsys)
    ]
    rows = records(result)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_sample_rows(samples / "sf0.01", "documents")
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row["shard"] for row in rows} == set(range(40))
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {40}
    assert_contiguous_slots(rows)
