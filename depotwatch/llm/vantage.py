"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

A node splits its points by their distance from a vantage point. By the triangle inequality, two points within
``reach`` of each other differ by at most ``reach`` in that distance. The inner branch therefore also includes points
up to ``reach`` beyond the boundary. This overlap puts every close pair in a common branch, so the two branches
never need to be compared with each other.

Distances between random fingerprints concentrate around the median, where the boundary is: with a ``reach`` of 3,
the overlap would hold a quarter of the points at every level. However, a pair within 3 bits is within 1 bit on one
half of the fingerprint. Each half therefore gets its own tree, which measures distances on that half with half the
threshold and replicates half as many points.

These functions run within a single task; :mod:`depotwatch.llm.simhash` distributes the shards across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

HALF_MASKS = (np.uint64(0xFFFF_FFFF), np.uint64(0xFFFF_FFFF_0000_0000))
FULL_MASK = HALF_MASKS[0] | HALF_MASKS[1]
LEAF_POINTS = 256
VANTAGE_TRIALS = 4
COMPARISON_BATCH_SIZE = 1 << 20
# Maximum number of comparisons after a split, as a fraction of the number without it.
MAX_SPLIT_COST_RATIO = 0.9


class Split(NamedTuple):
    """A Hamming ball of ``radius`` around ``vantage`` on the bits of ``mask``, with an overlap margin of ``reach``."""

    vantage: np.uint64
    mask: np.uint64
    radius: int
    reach: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inner points (in the ball or its overlap margin) and the outer points (outside the ball)."""
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return (
            points[distances <= self.radius + self.reach],
            points[distances > self.radius],
        )


class Node(NamedTuple):
    """An internal node of a shard tree. Each child is either another node or a shard ID."""

    split: Split
    inner: Node | int
    outer: Node | int


def build_shard_tree(
    sample: np.ndarray, half: int, max_distance: int, leaf_size: int
) -> Node | int:
    """Build the top levels of the tree for one ``half``, with about ``leaf_size`` sample points per shard.

    The sample only affects shard balance. Any tree co-locates every close pair.
    """
    shard_ids = count()

    def build_subtree(points: np.ndarray) -> Node | int:
        split = (
            find_best_split(points, half, max_distance)
            if len(points) > leaf_size
            else None
        )
        return (
            next(shard_ids)
            if split is None
            else Node(split, *map(build_subtree, split.branches(points)))
        )

    return build_subtree(sample)


def route_to_shards(
    tree: Node | int, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(shard_id, points)`` for each non-empty shard. Points near a boundary are replicated to both sides."""
    if not len(points):
        return
    if isinstance(tree, Node):
        inner, outer = tree.split.branches(points)
        yield from route_to_shards(tree.inner, inner)
        yield from route_to_shards(tree.outer, outer)
    else:
        yield tree, points


def find_best_split(points: np.ndarray, half: int, max_distance: int) -> Split | None:
    """Return the split that minimises comparisons over a few vantage points and all radii, or None if none saves enough.

    Distances on the full fingerprint are also tried, because they separate points that match on the tree's own half.
    """
    best_split = None
    best_cost = MAX_SPLIT_COST_RATIO * len(points) ** 2
    for mask, margin in (
        (HALF_MASKS[half], max_distance // 2),
        (FULL_MASK, max_distance),
    ):
        for vantage in points[:: -(-len(points) // VANTAGE_TRIALS)]:
            distances = np.bitwise_count((points ^ vantage) & mask)
            cumulative_counts = np.cumsum(
                np.bincount(distances, minlength=65 + margin), dtype=float
            )
            costs = (
                cumulative_counts[margin:] ** 2
                + (len(points) - cumulative_counts[:65]) ** 2
            )
            radius = int(costs.argmin())
            if costs[radius] < best_cost:
                best_split = Split(vantage, mask, radius, margin)
                best_cost = costs[radius]
    return best_split


def cluster_points(
    points: np.ndarray, half: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster distinct ``points`` and return the non-root points with their roots (each cluster's smallest point).

    Every pair within ``max_distance`` overall and within half that distance on the given ``half`` is an edge. Edges
    are merged with union-find as they are found, so memory and output stay linear in the size of a dense cluster.
    """
    points = np.sort(points)
    parents = np.arange(len(points))
    stack = [points]
    while stack:
        branch = stack.pop()
        if len(branch) > LEAF_POINTS and (
            split := find_best_split(branch, half, max_distance)
        ):
            stack += split.branches(branch)
            continue
        for left, right in _find_close_pairs(branch, max_distance):
            _union_sets(
                parents, np.searchsorted(points, left), np.searchsorted(points, right)
            )
    roots = points[_find_roots(parents, np.arange(len(points)))]
    return points[roots != points], roots[roots != points]


def _find_close_pairs(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    step = max(COMPARISON_BATCH_SIZE // max(len(points), 1), 1)
    for start in range(0, len(points), step):
        remaining = points[start:]
        rows, columns = np.nonzero(
            np.bitwise_count(remaining[:step, None] ^ remaining) <= max_distance
        )
        if (upper_triangle := rows < columns).any():
            yield remaining[rows[upper_triangle]], remaining[columns[upper_triangle]]


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(
        node_parents := parents[nodes], grandparents := parents[node_parents]
    ):
        parents[nodes] = grandparents
    return node_parents
