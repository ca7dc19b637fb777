"""Iterative graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is a join whose result is written to the shared folder, which truncates lineage and limits
recomputation after an executor failure to the current iteration. Only the final result is retained there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from depotwatch.operators.rows import skew_safe_join, union_all
from depotwatch.storage.tables import MaterializeFn, materialize, passing_steps


def nearest_marked_ancestor(nodes_df: DataFrame) -> DataFrame:
    """Return each node's nearest marked ``ancestor`` and its distance in ``hops``, given ``node, parent, marked`` rows.

    A marked node is its own ancestor at 0 hops. Nodes whose path ends or cycles before a marked node are omitted.
    """
    is_marked = col("marked")
    with passing_steps(nodes_df.sparkSession) as materialize_fn:
        state_df = materialize_fn(
            nodes_df.filter(is_marked | col("parent").isNotNull()).select(
                "node",
                when(is_marked, col("node")).otherwise(col("parent")).alias("ancestor"),
                when(is_marked, 0).otherwise(1).cast("bigint").alias("hops"),
                is_marked.alias("found"),
            )
        )
        previous_resolved_count = 0
        while True:
            resolved_count, pending_count = state_df.agg(
                count_if("found"), count_if(~col("found"))
            ).first()
            # Each iteration doubles the search distance. If one resolves no new nodes, later ones cannot either.
            if pending_count == 0 or resolved_count == previous_resolved_count:
                return materialize(state_df.filter("found").drop("found"))
            previous_resolved_count = resolved_count
            ancestors_df = state_df.toDF(
                "ancestor", "further", "further_hops", "further_found"
            )
            advanced_df = state_df.filter(~col("found")).join(ancestors_df, "ancestor")
            state_df = materialize_fn(
                state_df.filter("found").union(
                    advanced_df.select(
                        "node",
                        "further",
                        col("hops") + col("further_hops"),
                        "further_found",
                    )
                )
            )


def ancestor_totals(nodes_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum ``value_cols`` over each node and all its ancestors, counting each once, given ``node, parent`` rows.

    A null or unknown parent ends a path. Nodes in a cycle are treated as roots, each holding the cycle's totals.
    """
    with passing_steps(nodes_df.sparkSession) as materialize_fn:
        nodes_df = materialize_fn(nodes_df.select("node", "parent", *value_cols))
        cycle_nodes_df = nodes_df.join(
            _find_cycle_nodes(nodes_df, materialize_fn), "node", "left_semi"
        )
        cycles_df = connected_components(
            cycle_nodes_df.selectExpr("node as a", "parent as b").filter("a <> b")
        )
        members_df = cycle_nodes_df.join(cycles_df, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        totals_df = members_df.groupBy("component").agg(
            *[F.sum(name).alias(name) for name in value_cols]
        )
        cycle_roots_df = skew_safe_join(
            members_df.select("node", "component"), totals_df, ["component"]
        ).drop("component")
        state_df = materialize_fn(
            union_all(
                [nodes_df.join(cycle_nodes_df, "node", "left_anti"), cycle_roots_df]
            )
        )
        while not (pending_df := state_df.filter("parent is not null")).isEmpty():
            ancestors_df = state_df.select(
                col("node").alias("parent"),
                struct("parent", *value_cols).alias("above"),
            )
            sums = [
                col(name) + coalesce(col("above")[name], lit(0)) for name in value_cols
            ]
            advanced_df = pending_df.join(ancestors_df, "parent", "left").select(
                "node", "above.parent", *sums
            )
            state_df = materialize_fn(
                state_df.filter("parent is null").union(advanced_df)
            )
        return materialize(state_df.drop("parent"))


def _find_cycle_nodes(nodes_df: DataFrame, materialize_fn: MaterializeFn) -> DataFrame:
    """Find nodes in cycles by pointer jumping, which shrinks the set of jump targets until only those remain."""
    jumps_df = nodes_df.select("node", "parent").dropna()
    previous_target_count = None
    while True:
        targets_df = jumps_df.select(col("parent").alias("node")).distinct()
        if (target_count := targets_df.count()) in (0, previous_target_count):
            return targets_df
        previous_target_count = target_count
        jumps_df = materialize_fn(
            jumps_df.join(jumps_df.toDF("parent", "beyond"), "parent").selectExpr(
                "node", "beyond as parent"
            )
        )


def find_reachable_nodes(
    sources_df: DataFrame,
    edges_df: DataFrame,
    keys: Sequence[str],
    materialize_fn: MaterializeFn = materialize,
) -> DataFrame:
    """Return every ``node`` reachable from each key's source. The edges (``node`` to ``target``) must be acyclic."""
    node_keys = [*keys, "node"]
    reachable_df = materialize_fn(sources_df.select(*node_keys))
    jumps_df = materialize_fn(edges_df.select(*node_keys, "target").dropna())
    while True:
        new_nodes_df = materialize_fn(
            reachable_df.join(jumps_df, node_keys).select(
                *keys, col("target").alias("node")
            )
        )
        if new_nodes_df.isEmpty():
            return reachable_df
        reachable_df = reachable_df.union(new_nodes_df)
        doubled_df = jumps_df.join(
            jumps_df.toDF(*keys, "target", "beyond"), [*keys, "target"]
        )
        jumps_df = materialize_fn(
            doubled_df.select(*node_keys, col("beyond").alias("target"))
        )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative of its ``component``, given edges ``a, b`` without self-loops.

    In each iteration, every node is merged into the neighbour with the lowest hash, and the edges between the
    resulting groups form the next, smaller graph. Rehashing shrinks even a long path by a constant fraction
    (randomised contraction: Bögeholz, Brand and Todor, ICDE 2020). Each seed is used for two iterations: in
    the first a hub adopts the lowest hash in its neighbourhood, and in the second it propagates to all neighbours.
    """
    with passing_steps(edges_df.sparkSession) as materialize_fn:
        edges_df = materialize_fn(edges_df.select("a", "b"))
        label_history = []
        while not edges_df.isEmpty():
            seed = lit(len(label_history) // 2)
            incident_edges_df = edges_df.select(
                explode(array("a", "b")).alias("node"), "a", "b"
            )
            min_endpoint = least(
                *[
                    struct(
                        xxhash64(seed, endpoint).alias("h"), col(endpoint).alias("n")
                    )
                    for endpoint in "ab"
                ]
            )
            labels_df = materialize_fn(
                incident_edges_df.groupBy("node").agg(
                    F.min(min_endpoint)["n"].alias("component")
                )
            )
            cross_edges_df = (
                edges_df.join(labels_df.toDF("a", "x"), "a")
                .join(labels_df.toDF("b", "y"), "b")
                .filter("x <> y")
            )
            edges_df = materialize_fn(
                cross_edges_df.select(
                    least("x", "y").alias("a"), greatest("x", "y").alias("b")
                ).distinct()
            )
            label_history.append(labels_df)
        # Resolve labels in reverse order so that the large tables from early iterations are joined only once.
        components_df = (
            label_history.pop() if label_history else edges_df.toDF("node", "component")
        )
        for labels_df in reversed(label_history):
            joined_df = labels_df.join(
                components_df.toDF("component", "final"), "component", "left"
            )
            components_df = joined_df.select(
                "node", coalesce("final", "component").alias("component")
            )
        return materialize(components_df)
