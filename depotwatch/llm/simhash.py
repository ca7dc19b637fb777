"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002), with an exact search in vantage-point trees.

Texts are scanned once, and later stages shuffle 64-bit fingerprints instead. Fingerprints are deduplicated first,
so a group of identical documents costs no more than one document. The top levels of each tree partition the points
into overlapping shards, one task searches each shard, and connected components merge the groups across shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from depotwatch.llm.columns import document_key, text_or_empty
from depotwatch.llm.vantage import (
    HALF_MASKS,
    cluster_points,
    route_to_shards,
    build_shard_tree,
)
from depotwatch.llm.workers import ship_library
from depotwatch.operators.graphs import connected_components
from depotwatch.operators.rows import skew_safe_join
from depotwatch.storage.tables import materialize, passing_steps

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 50_000
SAMPLE_PER_SHARD = 256


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    Fingerprints use shingles of ``shingle_words`` words and match at a Hamming distance of up to ``max_distance``.

    The other two settings only affect performance. A shard holds about ``shard_points`` fingerprints. At most
    ``sample_points`` are collected to choose the shard boundaries; shards grow once that limit leaves fewer than
    ``SAMPLE_PER_SHARD`` samples for each.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shard_points: int = 16_384
    sample_points: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.shard_points, self.sample_points) < 1
            or not 0 <= self.max_distance <= 64
        ):
            raise ValueError(
                "max_distance must be from 0 to 64, and the other settings at least 1"
            )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit fingerprint of a UTF-8 text: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *[islice(words, offset, None) for offset in range(shingle_size)],
            strict=False,
        ),
    )
    hashes = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while hash_batch := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(hash_batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        signed=True,
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each input row's ``document`` key, ``doc_id``, ``fingerprint`` and near-duplicate group.

    A group is a connected component of matching fingerprints. Its canonical document is the one with the smallest
    id: ``keeper`` holds that document's key and ``component_id`` its id. Null and empty texts have fingerprint 0
    and are matched like any other text.
    """
    ship_library(docs.sparkSession)
    with passing_steps(docs.sparkSession) as materialize_step:
        fingerprints = materialize_step(
            docs.select(
                document_key(),
                _compute_fingerprint(config.shingle_words).alias("fingerprint"),
            )
        )
        sort_key = struct(isnull("document.doc_id").alias("nameless"), "document")
        points = materialize_step(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )

        components = connected_components(
            find_near_duplicate_edges(points.select("fingerprint"), config)
        )
        members = materialize_step(
            points.join(
                components.withColumnRenamed("node", "fingerprint"), "fingerprint"
            )
        )
        representatives = skew_safe_join(
            members,
            members.groupBy("component").agg(F.min("first").alias("leader")),
            ["component"],
        )
        joined = points.join(
            representatives.select("fingerprint", "leader"), "fingerprint", "left"
        )
        canonical_keys = joined.select(
            "fingerprint", coalesce("leader", "first")["document"].alias("keeper")
        )
        groups = materialize(
            skew_safe_join(fingerprints, canonical_keys, ["fingerprint"])
        )
    return groups.selectExpr(
        "document",
        "document.doc_id",
        "fingerprint",
        "keeper",
        "keeper.doc_id as component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one canonical row per group from :func:`near_duplicate_groups`, with the input columns unchanged."""
    duplicate_keys = (
        near_duplicate_groups(docs, config)
        .filter("document <> keeper")
        .select("document")
        .distinct()
    )
    duplicate_flags = duplicate_keys.withColumn("lost", lit(True)).hint("shuffle_hash")
    keyed = docs.select(document_key(), struct("*").alias("row"))
    canonical_docs = keyed.join(duplicate_flags, "document", "left").filter(
        "lost is null"
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    return (
        canonical_docs.withColumn("copy", row_number).filter("copy = 1").select("row.*")
    )


def find_near_duplicate_edges(
    points: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return near-duplicate edges ``a, b`` between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of matching pairs, but there is at most one edge
    per fingerprint and shard, however many pairs match.
    """
    trees = points.sparkSession.sparkContext.broadcast(
        _build_shard_trees(points, config)
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for half, tree in enumerate(trees.value):
                shards, parts = zip(
                    *route_to_shards(tree, _to_uint64(batch["fingerprint"])),
                    strict=True,
                )
                fingerprints = np.concatenate(parts).view(np.int64)
                shard_ids = np.repeat(np.int32(shards), [len(part) for part in parts])
                yield pa.record_batch(
                    {
                        "half": np.full_like(shard_ids, half),
                        "shard": shard_ids,
                        "fingerprint": fingerprints,
                    }
                )

    def search_shard(shard: pa.Table) -> pa.Table:
        members, roots = cluster_points(
            _to_uint64(shard["fingerprint"]),
            shard["half"][0].as_py(),
            config.max_distance,
        )
        return pa.table({"a": members.view(np.int64), "b": roots.view(np.int64)})

    ship_library(points.sparkSession)
    sharded = points.select("fingerprint").mapInArrow(
        route_batches, "half int, shard int, fingerprint bigint"
    )
    return sharded.groupBy("half", "shard").applyInArrow(
        search_shard, "a bigint, b bigint"
    )


def _build_shard_trees(points: DataFrame, config: SimHashConfig) -> list:
    sample_interval = max(
        config.shard_points // SAMPLE_PER_SHARD,
        -(-points.count() // config.sample_points),
        1,
    )
    sampled_points = points.filter(
        pmod(xxhash64("fingerprint"), lit(sample_interval)) == 0
    ).limit(config.sample_points)
    sample = np.sort(
        np.array([row.fingerprint for row in sampled_points.collect()], np.int64)
    ).view(np.uint64)
    samples_per_shard = min(SAMPLE_PER_SHARD, config.shard_points)
    return [
        build_shard_tree(sample, half, config.max_distance, samples_per_shard)
        for half in range(len(HALF_MASKS))
    ]


def _compute_fingerprint(shingle_words: int) -> Column:
    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash_udf(text_or_empty().cast("binary"))


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
