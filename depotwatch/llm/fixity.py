"""Fixity checks for WARC archives: use Merkle trees to locate the damaged records in each replica.

Each leaf hashes, in order, the records that start in one offset range, and each internal node hashes a fixed number
of adjacent ranges. Nodes are keyed by offset rather than record count, so all replicas share the same tree layout
and corruption that merges or splits records affects only its own range. The audit compares the roots first, then
descends only into nodes that differ between replicas.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from depotwatch.storage.tables import MaterializeFn, materialize


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees over ``records``, one per replica and archive. Each leaf spans 2 ** ``leaf_bits`` bytes.

    ``levels`` is ordered from leaves to roots. Each level has the columns ``replica, archive, node, digest``.
    A node's parent index is its own index shifted right by ``fanout_bits``.
    """

    records: DataFrame
    levels: Sequence[DataFrame]
    leaf_bits: int
    fanout_bits: int

    @property
    def roots(self) -> DataFrame:
        """The root ``digest`` of each ``replica`` and ``archive``."""
        return self.levels[-1].drop("node")


def build_forest(
    records: DataFrame,
    leaf_bits: int = 16,
    fanout_bits: int = 5,
    materialize_fn: MaterializeFn = materialize,
) -> MerkleForest:
    """Build Merkle trees from :func:`~depotwatch.llm.warc.read_replicas` rows. The longest archive sets the height.

    Rows with a null replica, archive or offset, or a negative offset, are ignored. Duplicate rows count once, and a
    null digest is treated as empty. Each aggregation group is bounded by one range's records or one node's children.
    """
    if leaf_bits < 0 or fanout_bits < 1:
        raise ValueError(
            "leaf_bits must not be negative, and fanout_bits must be at least 1"
        )
    valid = records.filter(
        "replica is not null and archive is not null and offset >= 0"
    )
    digest = coalesce("digest", lit(b"")).alias("digest")
    records = materialize_fn(
        valid.select(
            "replica", "archive", "offset", "length", digest, "readable", "target_uri"
        )
    )
    last_node = (records.agg(F.max("offset")).first()[0] or 0) >> leaf_bits
    levels = [
        materialize_fn(
            _build_parent_level(records.withColumnRenamed("offset", "node"), leaf_bits)
        )
    ]
    while last_node:
        levels.append(materialize_fn(_build_parent_level(levels[-1], fanout_bits)))
        last_node >>= fanout_bits
    return MerkleForest(records, levels, leaf_bits, fanout_bits)


def audit_replicas(forest: MerkleForest, replicas: Sequence[str]) -> DataFrame:
    """Compare the given ``replicas`` and return one row per fault, keyed by ``archive``, ``offset`` and ``replica``.

    Where replicas differ, the readable record with the most votes is the consensus record. ``finding`` is

    - ``corrupt`` if the replica's bytes differ from the consensus record or are not a readable record,
    - ``missing`` if the replica has no record starting at that offset, e.g. in a truncated or lost file,
    - ``unexpected`` if the replica has a record where most replicas have none,
    - ``disputed`` if different readable records tie for the most votes.

    ``length`` and ``target_uri`` come from the consensus record, falling back to the replica's own. ``repair_from``
    names a replica that has the consensus record. Identical replicas produce no rows.
    """
    replica_names = sorted(set(replicas))
    mismatches = None
    for level in reversed(forest.levels):
        nodes = level.filter(col("replica").isin(replica_names))
        nodes = (
            nodes
            if mismatches is None
            else _filter_by_parents(nodes, "node", forest.fanout_bits, mismatches)
        )
        is_consistent = (count("*") == len(replica_names)) & (
            F.min("digest") == F.max("digest")
        )
        mismatches = (
            nodes.groupBy("archive", "node")
            .agg(is_consistent.alias("agreed"))
            .filter("not agreed")
        )
    records = forest.records.filter(col("replica").isin(replica_names))
    return _find_replica_faults(
        _filter_by_parents(records, "offset", forest.leaf_bits, mismatches),
        replica_names,
    )


def _build_parent_level(children: DataFrame, bits: int) -> DataFrame:
    sorted_children = sort_array(
        collect_set(struct("node", F.hex("digest").alias("digest")))
    )
    serialized = transform(
        sorted_children, lambda child: concat_ws(":", child["node"], child["digest"])
    )
    grouped = children.groupBy(
        "replica", "archive", shiftright("node", bits).alias("parent")
    )
    hashed = grouped.agg(unhex(sha2(array_join(serialized, " "), 256)).alias("digest"))
    return hashed.withColumnRenamed("parent", "node")


def _filter_by_parents(
    df: DataFrame, position_col: str, bits: int, parents: DataFrame
) -> DataFrame:
    join_keys = parents.select("archive", col("node").alias("parent"))
    return df.withColumn("parent", shiftright(position_col, bits)).join(
        join_keys, ["archive", "parent"], "left_semi"
    )


def _find_replica_faults(records: DataFrame, replica_names: list[str]) -> DataFrame:
    offset_window = Window.partitionBy("archive", "offset")
    deduplicated = records.repartition("archive", "offset").dropDuplicates(
        ["archive", "offset", "replica", "digest"]
    )
    votes = count_if("readable").over(Window.partitionBy("archive", "offset", "digest"))
    copy = struct("votes", "digest", "replica", "length", "target_uri")
    with_votes = deduplicated.withColumn("votes", votes).withColumn(
        "most", F.max("votes").over(offset_window)
    )
    top_voted = when((col("votes") == col("most")) & (col("most") > 0), copy)
    per_offset = with_votes.groupBy("archive", "offset").agg(
        collect_list(copy).alias("copies"),
        F.min(top_voted).alias("best"),
        F.max(top_voted)["digest"].alias("rival"),
    )
    per_replica = per_offset.withColumn(
        "replica", explode(array(*map(lit, replica_names)).cast("array<string>"))
    )
    with_copy = per_replica.withColumn(
        "own",
        explode_outer(F.filter("copies", lambda x: x["replica"] == col("replica"))),
    )

    is_minority = 2 * size(array_distinct("copies.replica")) < len(replica_names)
    consensus = when(~is_minority & (col("best.digest") == col("rival")), col("best"))
    findings = with_copy.select(
        "archive",
        "offset",
        "replica",
        _classify_fault(col("own"), consensus, is_minority).alias("finding"),
        *[
            coalesce(consensus[name], col("own")[name]).alias(name)
            for name in ("length", "target_uri")
        ],
        consensus["replica"].alias("repair_from"),
    )
    return findings.filter("finding is not null")


def _classify_fault(actual: Column, consensus: Column, is_minority: Column) -> Column:
    return (
        when(actual.isNull(), when(~is_minority & col("best").isNotNull(), "missing"))
        .when(actual["votes"] == 0, "corrupt")
        .when(is_minority, "unexpected")
        .when(consensus.isNull(), "disputed")
        .when(actual["digest"] != consensus["digest"], "corrupt")
    )
