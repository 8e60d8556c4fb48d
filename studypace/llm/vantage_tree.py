"""Nearest-centroid search with a vantage-point tree (Yianilos, SODA 1993), using exact integer arithmetic.

Each internal node holds one centroid, its vantage point, and splits the rest between its children at the median
distance. Each half lies in a spherical shell around the vantage point, so by the triangle inequality a query's distance
to the shell is a lower bound for every centroid in it. Radii are rounded outwards, so bounds never overestimate.
"""

import math
from typing import NamedTuple

import numpy as np

_NONE = -1
_LONG_MAX = np.iinfo(np.int64).max
# Maximum number of queued nodes across a batch of query vectors, at 12 bytes per node.
_QUEUED_NODES = 1 << 21


class NearestResult(NamedTuple):
    """Each vector's ``cluster`` and squared ``distance``, plus the number of distance computations (``measured``)."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: int


class VantageTree:
    """A vantage-point tree over the rows of an integer matrix, with up to ``leaf_size`` rows per leaf."""

    def __init__(self, centroids: np.ndarray, leaf_size: int = 2):
        if not len(centroids) or leaf_size < 2:
            raise ValueError("A tree needs a centroid, and room for two in a leaf")
        self.centroids = centroids.astype(_select_exact_dtype(centroids))
        max_nodes = len(centroids)
        self._members = np.full((max_nodes, leaf_size), _NONE)
        self._children = np.full((max_nodes, 2), _NONE)
        self._inner, self._outer = np.zeros((2, max_nodes, 2), self.centroids.dtype)

        subtrees = [np.arange(len(centroids))]
        for node, indices in enumerate(subtrees):
            if len(indices) <= leaf_size:
                self._members[node, : len(indices)] = indices
                continue
            # An outlying vantage point separates the other points better than a central one.
            vantage = indices[
                _squared_distances(
                    self.centroids[indices], self.centroids[indices[0]]
                ).argmax()
            ]
            self._members[node, 0], remaining = vantage, indices[indices != vantage]
            distances = _squared_distances(
                self.centroids[remaining], self.centroids[vantage]
            )
            lower, upper = _sqrt_bounds(distances)
            for side, half in enumerate(
                np.array_split(np.argsort(distances, kind="stable"), 2)
            ):
                self._children[node, side] = len(subtrees)
                self._inner[node, side], self._outer[node, side] = (
                    lower[half[0]],
                    upper[half[-1]],
                )
                subtrees.append(remaining[half])

    def nearest(self, vectors: np.ndarray) -> NearestResult:
        """Find each vector's nearest centroid by best-first search, advancing one queue per vector in lockstep.

        A node is expanded if its lower bound is at most the best distance so far. Equality is included because ties go
        to the lowest centroid index. With little pruning a queue can grow to the size of the tree, so the batch size
        shrinks as the number of centroids grows.
        """
        vectors = vectors.astype(
            np.result_type(_select_exact_dtype(vectors), self.centroids.dtype),
            copy=False,
        )
        batch_size = max(1, _QUEUED_NODES // len(self.centroids))
        batches = np.split(vectors, range(batch_size, len(vectors), batch_size))
        clusters, distances, eval_counts = zip(*map(self._search, batches))
        return NearestResult(
            np.concatenate(clusters), np.concatenate(distances), sum(eval_counts)
        )

    def _search(self, vectors: np.ndarray) -> NearestResult:
        dtype = vectors.dtype
        infinity = math.inf if dtype == object else _LONG_MAX
        cluster = np.full(len(vectors), _NONE, np.int32)
        best_dist = np.full(len(vectors), infinity, dtype)
        active, eval_count = np.arange(len(vectors)), 0
        queues, bounds = (
            np.zeros((len(vectors), len(self.centroids) + 1), dt)
            for dt in (np.int32, dtype)
        )
        head, queue_size = np.zeros(len(vectors), int), 1
        while len(active):
            nodes = queues[active, head]
            # Iterate in reverse so that `distances` ends up holding the distances to the vantage points.
            for members in self._members[nodes].T[::-1]:
                rows = active[members != _NONE]
                indices = members[members != _NONE]
                distances = _squared_distances(vectors[rows], self.centroids[indices])
                is_better = (distances < best_dist[rows]) | (
                    distances == best_dist[rows]
                ) & (indices < cluster[rows])
                best_dist[rows[is_better]], cluster[rows[is_better]] = (
                    distances[is_better],
                    indices[is_better],
                )
                eval_count += len(rows)

            lower, upper = (root[:, None] for root in _sqrt_bounds(distances))
            gaps = np.maximum(
                np.maximum(self._inner[nodes] - upper, lower - self._outer[nodes]), 0
            )
            children = self._children[nodes]
            child_bounds = np.where(
                children == _NONE,
                infinity,
                np.maximum(gaps * gaps, bounds[active, head, None]),
            )
            for side, slot in enumerate((head, queue_size)):
                queues[active, slot], bounds[active, slot] = (
                    children[:, side],
                    child_bounds[:, side],
                )
            queue_size += 1
            head = bounds[active, :queue_size].argmin(axis=1)
            still_active = bounds[active, head] <= best_dist[active]
            active = active[still_active]
            head = head[still_active]
        return NearestResult(cluster, best_dist, eval_count)


def _select_exact_dtype(points: np.ndarray) -> type:
    """Return int64 if all squared distances fit in it with headroom, otherwise ``object`` for Python integers."""
    max_abs = max(int(points.max(initial=0)), -int(points.min(initial=0)))
    return np.int64 if 8 * points.shape[1] * max_abs**2 < _LONG_MAX else object


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differences = left - right
    return np.einsum("ij,ij->i", differences, differences)


def _sqrt_bounds(squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the floor and ceiling of each square root."""
    if squares.dtype == object:
        lower = np.array([math.isqrt(square) for square in squares], object)
    else:
        lower = np.sqrt(squares).astype(np.int64)
        lower -= lower * lower > squares
    return lower, lower + (lower * lower < squares)
