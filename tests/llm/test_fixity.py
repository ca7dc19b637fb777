"""Tests for WARC parsing and replica auditing, using synthetic records and injected corruption."""

from __future__ import annotations

import gzip
from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, count_distinct, lit

from depotwatch.llm.fixity import audit_replicas, build_forest
from depotwatch.llm.queries import replica_faults
from depotwatch.llm.warc import iter_entries, read_replicas
from tests.builders import make_df, rows
from tests.llm.corpus import make_random_text

RECORD_SCHEMA = "replica string, archive string, offset bigint, length bigint, digest binary, readable boolean, target_uri string"


def make_warc_record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: urn:{record_id}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def packed(plain: bytes) -> bytes:
    return gzip.compress(plain, mtime=0)


@pytest.mark.parametrize("store", [bytes, packed])
def test_detects_record_boundaries_regardless_of_block_content(store):
    nested = make_warc_record(99, b"nested")
    blocks = [
        b"",
        b"\r\n\r\n",
        nested,
        packed(nested),
        Random(1).randbytes(300_000),
        b"end",
    ]
    records = [store(make_warc_record(i, block)) for i, block in enumerate(blocks)]
    offsets = accumulate(map(len, records), initial=0)
    assert list(iter_entries(b"".join(records))) == [
        (next(offsets), len(record), sha256(record).digest(), True, f"urn:{i}")
        for i, record in enumerate(records)
    ]
    assert list(iter_entries(b"")) == []


@pytest.mark.parametrize("store", [bytes, packed])
def test_bit_flip_at_any_offset_corrupts_only_its_own_record(store):
    first, second, third = (
        store(make_warc_record(i, make_random_text(i, 20).encode())) for i in range(3)
    )
    intact = list(iter_entries(first + second + third))
    for offset in range(len(second)):
        before, corrupted, after = iter_entries(
            first + flip_bit(second, offset) + third
        )
        assert (before, after) == (intact[0], intact[2])
        assert corrupted[:2] == intact[1][:2] and corrupted.digest != intact[1].digest


def test_replica_faults_reports_corrupt_unexpected_and_missing_records(spark, tmp_path):
    raw = [make_warc_record(i, make_random_text(i, 3000).encode()) for i in range(12)]
    compressed = [packed(record) for record in raw]
    intact = {"x.warc": raw, "deep folder/x.warc.gz": compressed, "same.warc": raw}
    intact |= {"lost.warc": raw[:2], "empty.warc": []}
    replicas = {
        "a": intact,
        "b": intact | {"x.warc": [*raw[:5], flip_bit(raw[5], 500), *raw[6:], raw[0]]},
        "c": {name: records for name, records in intact.items() if name != "lost.warc"}
        | {"deep folder/x.warc.gz": [*compressed[:10], compressed[10][:99]]},
    }
    for replica, files in replicas.items():
        (tmp_path / f"{replica} copy" / "deep folder").mkdir(parents=True)
        for name, records in files.items():
            (tmp_path / f"{replica} copy" / name).write_bytes(b"".join(records))

    def make_finding(name: str, index: int, replica: str, kind: str) -> tuple:
        return (
            name,
            sum(map(len, intact[name][:index])),
            replica,
            kind,
            len(intact[name][index]),
            f"urn:{index}",
            "a",
        )

    assert rows(
        replica_faults(
            spark, {name: str(tmp_path / f"{name} copy") for name in replicas}
        )
    ) == Counter(
        [
            make_finding("x.warc", 5, "b", "corrupt"),
            (
                "x.warc",
                sum(map(len, raw)),
                "b",
                "unexpected",
                len(raw[0]),
                "urn:0",
                None,
            ),
            make_finding("deep folder/x.warc.gz", 10, "c", "corrupt"),
            make_finding("deep folder/x.warc.gz", 11, "c", "missing"),
            make_finding("lost.warc", 0, "c", "missing"),
            make_finding("lost.warc", 1, "c", "missing"),
        ]
    )


def test_range_reads_of_oversized_file_match_full_read(spark, tmp_path):
    raw = [make_warc_record(i, make_random_text(i, 100).encode()) for i in range(8)]
    outer_record = make_warc_record(99, b"".join(raw))
    parts = [
        b"junk",
        raw[0],
        outer_record,
        *map(packed, raw),
        bytes(7000),
        flip_bit(raw[1], 2),
        *raw[2:5],
        b"WARC",
    ]
    files = {"long 100%.warc.gz": b"".join(parts), "short.warc": raw[0]}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 3000)
    try:
        actual = read_replicas(spark, {"a": str(tmp_path)}, range_bytes=3000).collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert sorted(map(tuple, actual)) == [
        ("a", name, *entry) for name in files for entry in iter_entries(files[name])
    ]


def test_deep_merkle_tree_audit_finds_all_faults_and_skips_matching_branches(spark):
    rng = Random(7)
    record_keys = [
        (f"f{i % 3}", offset) for i, offset in enumerate(rng.sample(range(50_000), 600))
    ]
    faults = {
        (*key, rng.choice("abc")): rng.choice(["corrupt", "missing"])
        for key in record_keys[:60:3]
    }
    data = [
        (
            replica,
            *key,
            1,
            b"bad" if (*key, replica) in faults else str(key).encode(),
            True,
            None,
        )
        for key in record_keys
        for replica in "abc"
        if faults.get((*key, replica)) != "missing"
    ]
    forest = build_forest(
        make_df(spark, RECORD_SCHEMA, data), leaf_bits=6, fanout_bits=3
    )
    assert len(forest.levels) == 5
    root_digest_counts = forest.roots.groupBy("archive").agg(count_distinct("digest"))
    assert rows(root_digest_counts) == Counter([("f0", 3), ("f1", 1), ("f2", 1)])

    # These unreadable records would all be reported if the audit descended into trees whose root hashes match.
    tampered_df = forest.records.withColumn("readable", col("archive") == "f0")
    actual = audit_replicas(replace(forest, records=tampered_df), "abc").select(
        "archive", "offset", "replica", "finding"
    )
    assert rows(actual) == Counter((*key, kind) for key, kind in faults.items())


def test_two_replica_audit_handles_ties_nulls_and_duplicates(spark):
    data = [(replica, "f", 0, 5, None, True, None) for replica in "aab"]
    data += [
        ("a", "f", 5, 5, b"one", True, "u"),
        *[("b", "f", 5, 5, b"other", True, "u")] * 2,
    ]
    data += [
        ("a", "f", 10, None, b"junk", None, None),
        ("b", "f", 10, 5, b"fine", True, "v"),
    ]
    data += [
        ("a", "f", 15, 5, b"only", True, "w"),
        ("stranger", "f", 20, 5, b"x", True, None),
    ]
    data += [
        (*key, 1, b"x", True, None)
        for key in [(None, "f", 0), ("a", None, 0), ("a", "f", None)]
    ]
    forest = build_forest(
        make_df(spark, RECORD_SCHEMA, data).withColumns(
            {"node": lit(1), "votes": lit(9)}
        )
    )
    assert rows(audit_replicas(forest, ["a", "b"])) == Counter(
        [
            ("f", 5, "a", "disputed", 5, "u", None),
            ("f", 5, "b", "disputed", 5, "u", None),
            ("f", 10, "a", "corrupt", 5, "v", "b"),
            ("f", 15, "b", "missing", 5, "w", "a"),
        ]
    )
    assert (
        rows(
            audit_replicas(build_forest(make_df(spark, RECORD_SCHEMA, [])), ["a", "b"])
        )
        == Counter()
    )
