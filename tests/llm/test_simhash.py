"""Tests for SimHash fingerprints and vantage-point tree search against brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from depotwatch.llm.queries import simhash_groups
from depotwatch.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from depotwatch.llm.vantage import cluster_points, route_to_shards, build_shard_tree
from tests.builders import make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    make_random_text,
    records,
    read_sample_rows,
    with_conflicting_columns,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(points, edges) -> dict[int, int]:
    parent = {point: point for point in points}

    def find_root(point: int) -> int:
        while parent[point] != point:
            parent[point] = point = parent[parent[point]]
        return point

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {point: find_root(point) for point in points}


def brute_force_components(points: list[int], max_distance: int = 3) -> dict[int, int]:
    point_array = np.array(points, np.uint64)
    edges = (
        (a, int(b))
        for a in points
        for b in point_array[
            np.bitwise_count(point_array ^ np.uint64(a)) <= max_distance
        ]
    )
    return reference_connected_components(points, edges)


def make_fingerprints() -> list[int]:
    """Generate random fingerprints, chains with 1- to 5-bit steps, a dense cluster, and values with identical low 32 bits."""
    rng, points = Random(6), {0, 2**64 - 1, 2**63}
    for _ in range(1200):
        point = rng.getrandbits(64)
        for _ in range(4):
            points.add(point)
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
    points |= {
        0xABCDEF ^ sum(1 << bit for bit in rng.sample(range(0, 64, 4), 4))
        for _ in range(1000)
    }
    return sorted(points | {rng.getrandbits(20) << 40 for _ in range(800)})


def expected_component_ids(corpus: list[tuple]) -> Counter:
    fingerprints = [fingerprint(text) for _, text in corpus]
    components = brute_force_components(sorted(set(fingerprints)))
    min_doc_ids = {}
    docs = [(doc_id, fp) for (doc_id, _), fp in zip(corpus, fingerprints, strict=True)]
    for doc_id, fp in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        min_doc_ids.setdefault(components[fp], doc_id)
    return Counter((doc_id, fp, min_doc_ids[components[fp]]) for doc_id, fp in docs)


def test_fingerprints_match_reference():
    for text in [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b " * 70_000,
        make_random_text(1, 120_000),
    ]:
        assert simhash((text or "").encode(), 3) % 2**64 == fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_overlapping_shards_preserve_components_and_reduce_comparisons(max_distance):
    points = make_fingerprints()
    edges = []
    shard_sizes = []
    point_array = np.array(points, np.uint64)
    for half in (0, 1):
        for _, shard in route_to_shards(
            build_shard_tree(point_array[::5], half, max_distance, 150), point_array
        ):
            shard_sizes.append(len(shard))
            edges += zip(
                *[
                    endpoints.tolist()
                    for endpoints in cluster_points(shard, half, max_distance)
                ],
                strict=True,
            )
    assert reference_connected_components(points, edges) == brute_force_components(
        points, max_distance
    )
    assert (
        len(shard_sizes) > 16
        and sum(size**2 for size in shard_sizes) < len(points) ** 2
    )


def test_distributed_search_matches_brute_force_components(spark):
    points = make_fingerprints()
    signed_df = make_df(
        spark,
        "fingerprint bigint",
        [((point + 2**63) % 2**64 - 2**63,) for point in points],
    )
    edges = rows(
        find_near_duplicate_edges(
            signed_df.repartition(3),
            SimHashConfig(shard_points=600, sample_points=2500),
        )
    )
    assert reference_connected_components(
        points, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == brute_force_components(points)
    assert edges.total() < 5 * len(points)


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    words = make_random_text(1, 400).split()
    near_duplicates = [
        " ".join([*words[:n], "changed", *words[n + 1 :]]) for n in range(0, 400, 10)
    ]
    corpus = [
        *enumerate([*EDGE_CASE_TEXTS, *near_duplicates, make_random_text(2, 60_000)]),
        *[(200 + n, make_random_text(3, 50)) for n in range(30)],
    ]
    corpus += [
        (None, near_duplicates[0]),
        (None, make_random_text(4, 50)),
        (None, make_random_text(4, 50)),
    ]
    corpus += [(7, make_random_text(5, 50)), *[(-3, make_random_text(6, 50))] * 3]
    docs = with_conflicting_columns(make_documents_df(spark, corpus))
    groups = records(near_duplicate_groups(docs))
    actual = Counter(
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in groups
    )
    assert actual == expected_component_ids(corpus)

    components = brute_force_components(sorted({fp for _, fp, _ in actual}))
    assert len(set(components.values())) < len(components)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(
        (components[fingerprint(row["text"])], row["doc_id"])
        for row in records(deduplicated_df)
    ) == Counter({(components[fp], component_id) for _, fp, component_id in actual})
    assert records(drop_near_duplicates(make_documents_df(spark, []))) == []


def test_dedup_shuffles_documents_and_duplicates_once_each(spark, samples, capsys):
    docs = spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
    assert get_physical_plan(drop_near_duplicates(docs), capsys).count("Exchange") == 2


def test_query_groups_sample_documents(spark, samples):
    expected = expected_component_ids(
        [
            (doc["doc_id"], doc["text"])
            for doc in read_sample_rows(samples / "sf0.01", "documents")
        ]
    )
    result = rows(simhash_groups(spark, str(samples / "sf0.01")))
    assert result == Counter(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    )
