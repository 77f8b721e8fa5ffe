"""A vantage-point tree (Yianilos, 1993) over 64-bit fingerprints, built and searched level by level."""

from __future__ import annotations

import math

import numpy as np

_NUM_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).view(np.int8)


def compute_tree_depth(n_points: int, leaf_size: int) -> int:
    """Return the minimum depth at which leaves hold at most ``leaf_size`` points on average."""
    return math.ceil(math.log2(max(n_points / leaf_size, 1)))


class VantageTree:
    """A complete binary tree. Node ``n`` routes points within its radius to ``2n`` and the rest to ``2n + 1``."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth, self.leaves = depth, 2**depth
        self._vantage, self._radius = np.zeros(self.leaves, np.int64), np.zeros(
            self.leaves, np.int8
        )
        rng = np.random.default_rng(0)
        points, node = np.sort(points), np.ones(len(points), np.int64)
        for width in (2**level for level in range(depth)):
            # The last write to a node wins, so shuffling picks a random vantage point from each node's own points.
            shuffled = rng.permutation(len(points))
            self._vantage[node[shuffled]] = points[shuffled]
            distance = hamming_distance(points, self._vantage[node])
            counts = np.bincount(
                (node - width) * _NUM_DISTANCES + distance,
                minlength=width * _NUM_DISTANCES,
            )
            cumulative_counts = counts.reshape(width, _NUM_DISTANCES).cumsum(axis=1)
            self._radius[width : 2 * width] = np.abs(
                2 * cumulative_counts - cumulative_counts[:, -1:]
            ).argmin(axis=1)
            node = 2 * node + (distance > self._radius[node])

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf each point is assigned to."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (
                hamming_distance(points, self._vantage[node]) > self._radius[node]
            )
        return node - self.leaves

    def within_reach(
        self, points: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point with every leaf that may contain a neighbor within ``max_distance`` bits.

        By the triangle inequality, two such points' distances to a vantage point differ by at most ``max_distance``.
        """
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            margin = hamming_distance(points, self._vantage[node]) - self._radius[node]
            inner = (margin <= max_distance).nonzero()[0]
            outer = (margin > -max_distance).nonzero()[0]
            points = np.append(points[inner], points[outer])
            node = np.append(2 * node[inner], 2 * node[outer] + 1)
        return points, node - self.leaves
