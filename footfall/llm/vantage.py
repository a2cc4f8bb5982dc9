"""Vantage-point trees over 64-bit fingerprints, using the Hamming distance on the bits selected by a mask.

Each node assigns points within ``split`` of its vantage point to the inner branch and the rest to the outer. By
the triangle inequality, a query at distance ``d`` from the vantage point has a neighbour within ``reach`` in the
inner branch only if ``d <= split + reach``, and in the outer only if ``d > split - reach``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ALL_BITS = (1 << 64) - 1
LEAF_POINTS = 64
LEAF_COMPARISONS = 1 << 16
VANTAGE_TRIALS = 8


def hamming_distances(
    points: np.ndarray, vantage: np.ndarray, bitmask: int
) -> np.ndarray:
    """Return the Hamming distances between unsigned fingerprints, counting only the bits in ``bitmask``."""
    return np.bitwise_count((points ^ vantage) & np.uint64(bitmask)).view(np.int8)


@dataclass(frozen=True)
class ShardTree:
    """The top levels of a vantage-point tree, with one shard per leaf. Node ``n`` has children ``2n`` and ``2n + 1``."""

    bits: int
    reach: int
    vantage: np.ndarray
    split: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, bitmask: int, reach: int) -> ShardTree:
        """Build a tree that halves the sample at each level. The sample affects shard balance, not correctness."""
        vantage = np.zeros(1 << depth, np.uint64)
        split = np.full(1 << depth, 64 + reach)
        points_by_node = {1: sample}
        for node in range(1, 1 << depth):
            points = points_by_node.pop(node, sample[:0])
            if len(points):
                # Pick the candidate with the highest distance variance, so fewer points lie near the boundary.
                distances = hamming_distances(
                    points, points[:VANTAGE_TRIALS, None], bitmask
                )
                best_idx = distances.var(axis=1).argmax()
                vantage[node], split[node] = points[best_idx], _split_distance(
                    distances[best_idx]
                )
                inner = distances[best_idx] <= split[node]
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    points[inner],
                    points[~inner],
                )
        return cls(bitmask, reach, vantage, split)

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Route each point to its home shard and every higher-numbered shard within ``reach``.

        Returns parallel arrays of fingerprints, shard ids and flags marking the home shard.
        """
        node = home_node = np.ones(len(points), np.int64)
        while len(node) and node[0] < len(self.split):
            margin = (
                hamming_distances(points, self.vantage[node], self.bits)
                - self.split[node]
            )
            home_node = 2 * home_node + (
                hamming_distances(points, self.vantage[home_node], self.bits)
                > self.split[home_node]
            )
            inner = (margin <= self.reach) & (2 * node >= home_node)
            outer = margin > -self.reach
            node = np.concatenate([2 * node[inner], 2 * node[outer] + 1])
            points, home_node = (
                np.concatenate([values[inner], values[outer]])
                for values in (points, home_node)
            )
        return points, node, node == home_node


def find_neighbours(
    points: np.ndarray, queries: np.ndarray, radius: int, bitmask: int, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of point and query indices for pairs at most ``radius`` apart. The points must be distinct.

    Every such pair within distance ``reach`` on ``bitmask`` is found; others may be. The tree is built lazily as
    all queries traverse it together, so branches that no query visits are never built.
    """
    stack = [(np.arange(len(points)), np.arange(len(queries)), bitmask, reach)]
    while stack:
        point_idx, query_idx, bitmask, reach = stack.pop()
        if (
            len(point_idx) <= LEAF_POINTS
            or len(point_idx) * len(query_idx) <= LEAF_COMPARISONS
        ):
            for start in range(0, len(query_idx), LEAF_COMPARISONS):
                batch_idx = query_idx[start : start + LEAF_COMPARISONS]
                matches = np.flatnonzero(
                    np.bitwise_count(points[point_idx, None] ^ queries[batch_idx])
                    <= radius
                )
                yield point_idx[matches // len(batch_idx)], batch_idx[
                    matches % len(batch_idx)
                ]
            continue
        vantage = points[point_idx[len(point_idx) // 2]]
        point_dists = hamming_distances(points[point_idx], vantage, bitmask)
        if not point_dists.any():
            stack.append((point_idx, query_idx, ALL_BITS, radius))
            continue
        split = _split_distance(point_dists)
        query_dists = hamming_distances(queries[query_idx], vantage, bitmask)
        stack.append(
            (
                point_idx[point_dists <= split],
                query_idx[query_dists <= split + reach],
                bitmask,
                reach,
            )
        )
        stack.append(
            (
                point_idx[point_dists > split],
                query_idx[query_dists > split - reach],
                bitmask,
                reach,
            )
        )


def _split_distance(distances: np.ndarray) -> int:
    """Return the distance threshold that splits the points most evenly."""
    return int(np.abs(2 * np.bincount(distances).cumsum() - len(distances)).argmin())
