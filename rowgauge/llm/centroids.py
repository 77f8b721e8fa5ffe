"""The in-memory part of the vector index: balanced centroids and a nearest-neighbour graph for searching them."""

from __future__ import annotations

import math

import numpy as np

_SPLIT_STEPS = 8
_GRAPH_DEGREE = 16
_BATCH_SIZE = 512
# The search expands centroids up to this multiple of the selection radius, to escape local minima.
_SEARCH_SLACK_FACTOR = 1.15


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of ``left`` and ``right``, up to rounding error."""
    left, right = left - right[0], right - right[0]
    return np.maximum(
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1), 0
    )


def fit_balanced_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Fit centroids for ``k`` equal-sized clusters by bisecting k-means. Sibling clusters are adjacent in the result."""
    centroid = sample.mean(axis=0)
    if k == 1 or (sample == sample[0]).all():
        return centroid[None]
    split_index = max(len(sample) * (k // 2) // k, 1)
    direction = sample[((sample - centroid) ** 2).sum(axis=1).argmax()] - centroid
    for _ in range(_SPLIT_STEPS):
        low, high = np.split(
            sample[np.argsort(sample @ direction, kind="stable")], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return np.vstack(
        [fit_balanced_centroids(low, k // 2), fit_balanced_centroids(high, k - k // 2)]
    )


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each vector's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    indices = np.zeros((len(vectors), k), np.int64)
    distances = np.zeros((len(vectors), k))
    for start in range(0, len(vectors), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        sq_distances = squared_distances(vectors[batch], centroids)
        indices[batch] = sq_distances.argpartition(range(k), axis=1)[:, :k]
        distances[batch] = np.sqrt(
            np.take_along_axis(sq_distances, indices[batch], axis=1)
        )
    return indices, distances


class CentroidGraph:
    """Nearest-neighbour graph over centroids, with ring edges to keep it connected."""

    def __init__(self, centroids: np.ndarray, cluster_sizes: np.ndarray) -> None:
        """Build the graph. ``cluster_sizes[i]`` is the number of vectors whose nearest centroid is ``i``."""
        self.centroids = centroids
        self._sizes = cluster_sizes
        node_ids = np.arange(len(centroids))
        neighbours, _ = find_nearest_centroids(centroids, centroids, _GRAPH_DEGREE + 1)
        self._links = np.column_stack(
            [neighbours, np.roll(node_ids, 1), np.roll(node_ids, -1)]
        )
        self._entries = node_ids[:: math.isqrt(len(node_ids))]

    def select(self, query: np.ndarray, ratio: float, min_vectors: int) -> np.ndarray:
        """Return indices of centroids within ``ratio`` times the nearest distance, or more to cover ``min_vectors``."""
        visited = np.zeros(0, np.int64)
        distances = np.zeros(0)
        frontier = self._entries
        expanded = np.zeros(0, bool)
        while len(frontier):
            visited = np.append(visited, frontier)
            expanded = np.append(expanded, np.zeros(len(frontier), bool))
            distances = np.append(
                distances, np.linalg.norm(self.centroids[frontier] - query, axis=1)
            )
            order = distances.argsort()
            cutoff = self._sizes[visited[order]].cumsum().searchsorted(min_vectors)
            radius = max(
                ratio * distances[order[0]],
                distances[order[cutoff]] if cutoff < len(order) else np.inf,
            )
            to_expand = ~expanded & (distances <= _SEARCH_SLACK_FACTOR * radius)
            expanded |= to_expand
            frontier = np.setdiff1d(self._links[visited[to_expand]], visited)
        return visited[distances <= radius]
