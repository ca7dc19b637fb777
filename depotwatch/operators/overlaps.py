"""Group the owners of overlapping sets without pairing all owners of a frequent item.

Three exact techniques limit the number of candidate pairs:

* Items are sorted by ascending frequency. Two sets that share enough items also share one of their
  rarer ones, so the most frequent items of a set are never used on their own (prefix filtering).
* Owners are joined on a *blocking key* of shared items. A hot key generates no pairs: it is extended one item
  at a time, until it has few enough owners or is long enough to prove a link.
* The items of the keys that remain hot, as after a few power outages, are a set's *core*. Owners with the
  same core are all linked to each other. They form a *clique*, which is counted and compared as a single node, so
  links implied by cores alone are built only between cliques.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from depotwatch.operators.graphs import connected_components
from depotwatch.operators.rows import skew_safe_join, union_all
from depotwatch.storage.tables import MaterializeFn, materialize, passing_steps

HOT_KEY_THRESHOLD = 64


def find_overlap_groups(
    owner_items: DataFrame, min_shared: int, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Link and group owners that share at least ``min_shared`` items in a scope, given rows of ``scope, owner, item``.

    Each linked ``owner`` gets its number of ``links``, and the ``group_id`` (minimum owner) and ``group_size``
    of its connected component. An owner's items are collected into one row, so their number must be bounded.
    ``crowd`` is the hot key threshold and only affects performance.
    """
    with passing_steps(owner_items.sparkSession) as materialize_fn:
        item_sets = materialize_fn(
            _build_ordered_item_sets(materialize_fn(owner_items.distinct()), min_shared)
        )
        keys, hot_keys = build_blocking_keys(
            item_sets, min_shared, crowd, materialize_fn
        )
        owners, cliques = _build_owner_and_clique_nodes(
            item_sets, hot_keys, materialize_fn
        )
        clique_keys = union_all(
            build_blocking_keys(cliques, min_shared, crowd, materialize_fn)
        )
        owner_edges = materialize_fn(_find_overlap_edges(owners, keys, min_shared))
        clique_edges = materialize_fn(
            _find_overlap_edges(cliques, clique_keys, min_shared)
        )

        clique_link_counts = _with_neighbour_counts(cliques, clique_edges).selectExpr(
            "anchor", "others + owners - 1 as through_bloc"
        )
        link_counts = skew_safe_join(
            _with_neighbour_counts(owners, owner_edges),
            clique_link_counts,
            ["anchor"],
            "left",
        )
        linked = link_counts.withColumn(
            "links", expr("others + coalesce(through_bloc, 0)")
        ).filter("links > 0")

        edges = (
            owner_edges.union(clique_edges)
            .selectExpr("a_anchor as a", "b_anchor as b")
            .filter("a <> b")
        )
        with_components = skew_safe_join(
            linked,
            connected_components(edges).toDF("anchor", "component"),
            ["anchor"],
            "left",
        )
        members = materialize(
            with_components.selectExpr(
                "node as owner", "links", "coalesce(component, anchor) as component"
            )
        )
    groups = members.groupBy("component").agg(
        F.min("owner").alias("group_id"), count("*").alias("group_size")
    )
    return skew_safe_join(members, groups, ["component"]).select(
        "owner", "group_id", "group_size", "links"
    )


def build_blocking_keys(
    item_sets: DataFrame,
    min_shared: int,
    crowd: int,
    materialize_fn: MaterializeFn = materialize,
) -> tuple[DataFrame, DataFrame]:
    """Return the regular and hot blocking keys as ``scope, key, node``, given rows of ``scope, node, items``.

    Hot keys have more than ``crowd`` nodes and consist of ``min_shared`` items. Any two nodes that share that
    many items have a common key of either kind.
    Every set must have at least ``min_shared`` items, ordered consistently across its scope.
    """
    item_sets = item_sets.select("scope", "node", "items")
    prefixes = item_sets.withColumns({"key": F.slice("items", 1, 0), "passed": lit(0)})
    regular_keys = []
    for num_remaining in reversed(range(min_shared)):
        candidate_items = F.slice(
            "items", col("passed") + 1, size("items") - col("passed") - num_remaining
        )
        extended_keys = prefixes.select(
            "*", posexplode(candidate_items).alias("index", "item")
        ).selectExpr(
            "scope",
            "array_append(key, item) as key",
            "node",
            "passed + index + 1 as passed",
        )
        key_counts = (
            extended_keys.groupBy("scope", "key")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        shared_keys = materialize_fn(
            skew_safe_join(extended_keys, key_counts, ["scope", "key"])
        )
        regular_keys.append(shared_keys.filter(col("holders") <= crowd))
        hot_keys = shared_keys.filter(col("holders") > crowd)
        if hot_keys.isEmpty():
            break
        prefixes = hot_keys.join(item_sets, ["scope", "node"])
    return union_all(regular_keys).select("scope", "key", "node"), hot_keys.select(
        "scope", "key", "node"
    )


def _build_ordered_item_sets(
    distinct_owner_items: DataFrame, min_shared: int
) -> DataFrame:
    """Return each owner as ``node`` with its shared ``items``, rarest first, if it has at least ``min_shared``."""
    item_counts = (
        distinct_owner_items.groupBy("scope", "item")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    items = sort_array(collect_list(struct("holders", "item")))["item"].alias("items")
    item_sets = (
        skew_safe_join(distinct_owner_items, item_counts, ["scope", "item"])
        .groupBy("scope", col("owner").alias("node"))
        .agg(items)
    )
    return item_sets.filter(size("items") >= min_shared)


def _build_owner_and_clique_nodes(
    item_sets: DataFrame, hot_keys: DataFrame, materialize_fn: MaterializeFn
) -> tuple[DataFrame, DataFrame]:
    """Build a ``node`` per owner and per clique. A clique's items are its core; ``anchor`` is its representative."""
    hot_items = hot_keys.select("scope", "node", explode("key").alias("item"))
    cores = hot_items.groupBy("scope", "node").agg(
        sort_array(collect_set("item")).alias("core")
    )
    with_cores = materialize_fn(item_sets.join(cores, ["scope", "node"], "left"))
    clique_members = with_cores.filter("core is not null")
    non_members = with_cores.filter("core is null")
    cliques = materialize_fn(
        clique_members.groupBy("scope", "core").agg(
            F.min("node").alias("anchor"), count("*").alias("owners")
        )
    )
    with_anchors = [
        skew_safe_join(clique_members, cliques.drop("owners"), ["scope", "core"]),
        non_members.withColumn("anchor", col("node")),
    ]
    return (
        union_all(with_anchors).withColumn("owners", lit(1)),
        cliques.selectExpr(
            "scope",
            "anchor as node",
            "anchor",
            "owners",
            "core as items",
            "slice(core, 1, 0) as core",
        ),
    )


def _find_overlap_edges(
    nodes: DataFrame, keys: DataFrame, min_shared: int
) -> DataFrame:
    """Return node pairs ``a, b`` that share a blocking key and enough items, excluding pairs linked by cores alone."""
    key_matches = keys.toDF("scope", "key", "a").join(
        keys.toDF("scope", "key", "b"), ["scope", "key"]
    )
    candidates = key_matches.filter("a < b").select("a", "b").distinct()
    for side in "ab":
        prefixed_cols = [
            f"{name} as {side}_{name}" for name in ("anchor", "owners", "items", "core")
        ]
        candidates = candidates.join(
            nodes.selectExpr(f"node as {side}", *prefixed_cols), side
        )
    item_overlap, core_overlap = (
        array_size(array_intersect(f"a_{column}", f"b_{column}"))
        for column in ("items", "core")
    )
    edges = candidates.filter(
        (item_overlap >= min_shared) & (coalesce(core_overlap, lit(0)) < min_shared)
    )
    return edges.select("a", "b", "a_anchor", "b_anchor", "a_owners", "b_owners")


def _with_neighbour_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``others``, the total number of owners in each node's neighbours."""
    endpoints = edges.selectExpr("stack(2, a, b_owners, b, a_owners) as (node, others)")
    return nodes.join(
        endpoints.groupBy("node").agg(F.sum("others").alias("others")), "node", "left"
    ).fillna(0, "others")
