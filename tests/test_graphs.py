"""Tests that compare the graph operators with naive reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from depotwatch.operators.graphs import connected_components, nearest_marked_ancestor
from depotwatch.operators.overlaps import find_overlap_groups, build_blocking_keys
from tests.builders import make_df, rows


def reference_connected_components(edges: list[tuple]) -> dict[object, frozenset]:
    component_by_node = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *[component_by_node.get(node, ()) for node in edge]
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def test_nearest_marked_ancestor_on_long_chains_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 40)} | {
        0: None,
        50: 51,
        51: 50,
        52: 50,
        60: 60,
        61: 999,
    }
    parents |= {70: 71, 71: 72, 72: 70}
    marked = {2, 30, 71}
    expected = []
    for node in parents:
        path = [node]
        while (
            path[-1] not in marked
            and path[-1] in parents
            and parents[path[-1]] not in path
        ):
            path.append(parents[path[-1]])
        if path[-1] in marked:
            expected.append((node, path[-1], len(path) - 1))
    nodes_df = make_df(
        spark,
        "node int, parent int, marked boolean",
        [(n, p, n in marked) for n, p in parents.items()],
    )
    assert rows(nearest_marked_ancestor(nodes_df)) == Counter(expected)


def test_connected_components_of_a_path_a_star_and_a_pair(spark):
    edges = (
        [(n, n + 1) for n in range(20)]
        + [(100, n) for n in range(101, 130)]
        + [(200, 201), (201, 200)]
    )
    members = defaultdict(list)
    for node, component in rows(
        connected_components(make_df(spark, "a int, b int", edges))
    ).elements():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, set(reference_connected_components(edges).values()))
    )


@pytest.mark.parametrize("crowd", [1000, 6, 2], ids=["rare", "popular", "in cores"])
def test_overlap_groups(spark, crowd):
    rng = Random(4)
    item_sets = {
        f"w{n:02}": {0, *rng.sample(range(1, 14), rng.randrange(5))} for n in range(60)
    }
    item_sets |= {f"twin{n}0": {90, 91, 92} for n in range(3)}
    item_sets |= {
        f"cut{n}1": {*rng.sample(range(80, 85), 3), *rng.sample(range(14), 2)}
        for n in range(25)
    }
    scopes = {owner: int(owner[-1]) % 2 for owner in item_sets}
    edges = [
        (a, b)
        for a, b in combinations(item_sets, 2)
        if scopes[a] == scopes[b] and len(item_sets[a] & item_sets[b]) >= 3
    ]
    owner_items = [
        (scopes[owner], owner, item)
        for owner, items in item_sets.items()
        for item in items
    ]

    result = find_overlap_groups(
        make_df(spark, "scope int, owner string, item int", owner_items * 2), 3, crowd
    )
    assert rows(result) == Counter(
        (owner, min(group), len(group), sum(owner in edge for edge in edges))
        for owner, group in reference_connected_components(edges).items()
    )


def test_fully_connected_scope_is_counted_without_enumerating_pairs(spark):
    num_owners = 50_000
    items_expr = "explode(array(-1, -2, -3, id div 2)) as item"
    owner_items_df = spark.range(num_owners).selectExpr(
        "0 as scope", "id as owner", items_expr
    )
    result = (
        find_overlap_groups(owner_items_df, 3)
        .groupBy("group_id", "group_size", "links")
        .count()
    )
    assert list(rows(result)) == [(0, num_owners, num_owners - 1, num_owners)]


def test_large_block_covering_small_share_of_scope_skips_pairwise_comparison(spark):
    num_owners, owners_per_outage = 20_000, 800
    minutes_expr = ", ".join(
        f"-3 * (id div {owners_per_outage}) - {minute}" for minute in (1, 2, 3)
    )
    item_sets_df = spark.range(num_owners).selectExpr(
        "0 as scope", "id as node", f"array(id div 2, {minutes_expr}) as items"
    )
    pairwise_blocks_df, large_blocks_df = build_blocking_keys(item_sets_df, 3, crowd=64)
    assert rows(pairwise_blocks_df.groupBy("key").count().select("count")) == {
        (2,): num_owners // 2
    }
    assert rows(large_blocks_df.groupBy("key").count().select("count")) == {
        (owners_per_outage,): num_owners // owners_per_outage
    }
