"""Nearest-centroid reassignment after a k-means centroid update.

Implements the Shallot search from Borgelt, "Even Faster Exact k-Means Clustering" (2020).
Comparisons use exact integer squared distances. Only the bounds are floating point, and they are
rounded outwards, so they never prune the centroid that an exhaustive search would choose.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROUNDING_TOLERANCE = 1e-12
# Squared norms below this limit keep squared distances below 2**63, avoiding int64 overflow.
_MAX_SQUARED_NORM = 2.0**61


@dataclass
class Bounds:
    """Per-vector state carried between assignment steps.

    Attributes:
        cluster: Index of the nearest centroid.
        second: Index of the second-nearest centroid as of the last search.
        upper: Upper bound on the distance to the nearest centroid.
        lower: Lower bound on the distance to every other centroid.
        compared: Number of distance computations so far.
    """

    cluster: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray
    compared: np.ndarray


class ShallotSearch:
    """Search index of centroids, their drift from ``before`` and their neighbours by distance."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray):
        self._centroids = _validate_points(centroids)
        self._drift = _sqrt_upper_bound(_squared_norms(centroids - before))
        sq_dists = np.array(
            [_squared_norms(centroids - centroid) for centroid in centroids]
        )
        np.fill_diagonal(sq_dists, -1)
        self._neighbours = np.argsort(sq_dists, axis=1, kind="stable")[:, 1:]
        self._gaps = _sqrt_lower_bound(
            np.take_along_axis(sq_dists, self._neighbours, axis=1)
        )

    def reassign(self, points: np.ndarray, bounds: Bounds) -> None:
        """Reassign points and update ``bounds`` in place. Ties go to the lowest centroid index."""
        _validate_points(points)
        most_moved = np.argmax(self._drift)
        second_drift = np.delete(self._drift, most_moved).max(initial=0)
        bounds.upper += self._drift[bounds.cluster]
        bounds.lower -= np.where(
            bounds.cluster == most_moved, second_drift, self._drift[most_moved]
        )

        half_min_dist = self._gaps.min(axis=1, initial=np.inf) / 2
        prune_threshold = np.maximum(bounds.lower, half_min_dist[bounds.cluster])
        candidates = np.flatnonzero(bounds.upper >= prune_threshold)
        assigned_sq_dists = self._distances(
            points[candidates], bounds.cluster[candidates]
        )
        bounds.upper[candidates] = _sqrt_upper_bound(assigned_sq_dists)
        bounds.compared[candidates] += 1

        needs_search = bounds.upper[candidates] >= prune_threshold[candidates]
        rows = candidates[needs_search]
        nearest = _TwoNearest(bounds.cluster[rows], assigned_sq_dists[needs_search])
        bounds.compared[rows] += self._search(
            points[rows], nearest, bounds.second[rows]
        )
        bounds.cluster[rows], bounds.second[rows] = nearest.clusters
        bounds.upper[rows] = _sqrt_upper_bound(nearest.squares[0])
        bounds.lower[rows] = _sqrt_lower_bound(nearest.squares[1])

    def _search(
        self, points: np.ndarray, nearest: _TwoNearest, second: np.ndarray
    ) -> np.ndarray:
        """Find each point's two nearest centroids and return its number of distance computations.

        The search ball is centred on the closer of the two cached centroids. Its radius is the
        point's distance to that centroid plus its distance to the current second nearest. No
        centroid outside it can be in the top two, so it shrinks whenever a closer second is found.
        """
        rows = np.arange(len(points))
        n_compared = np.ones(len(points), np.int64)
        nearest.offer(rows, second, self._distances(points, second))
        (pivot, visited), pivot_dist = nearest.clusters.copy(), _sqrt_upper_bound(
            nearest.squares[0]
        )
        for rank in range(self._gaps.shape[1]):
            radius = pivot_dist[rows] + _sqrt_upper_bound(nearest.squares[1, rows])
            rows = rows[self._gaps[pivot[rows], rank] <= radius]
            if not len(rows):
                break
            pending = rows[self._neighbours[pivot[rows], rank] != visited[rows]]
            neighbours = self._neighbours[pivot[pending], rank]
            nearest.offer(
                pending, neighbours, self._distances(points[pending], neighbours)
            )
            n_compared[pending] += 1
        return n_compared

    def _distances(self, points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to its centroid in ``clusters``."""
        return _squared_norms(points - self._centroids[clusters])


class _TwoNearest:
    """Tracks each point's two nearest ``clusters`` and their squared distances (``squares``)."""

    def __init__(self, clusters: np.ndarray, sq_dists: np.ndarray):
        sentinel = np.full(len(clusters), np.iinfo(np.int64).max)
        self.clusters = np.stack([clusters, sentinel])
        self.squares = np.stack([sq_dists, sentinel])

    def offer(
        self, rows: np.ndarray, clusters: np.ndarray, sq_dists: np.ndarray
    ) -> None:
        for rank in (0, 1):
            old_clusters = self.clusters[rank, rows]
            old_sq_dists = self.squares[rank, rows]
            closer = (sq_dists < old_sq_dists) | (sq_dists == old_sq_dists) & (
                clusters < old_clusters
            )
            self.clusters[rank, rows[closer]] = clusters[closer]
            self.squares[rank, rows[closer]] = sq_dists[closer]
            clusters = np.where(closer, old_clusters, clusters)
            sq_dists = np.where(closer, old_sq_dists, sq_dists)


def _validate_points(points: np.ndarray) -> np.ndarray:
    if (_squared_norms(points.astype(float)) >= _MAX_SQUARED_NORM).any():
        raise ValueError(
            "A vector is too long for 64-bit distances; choose a smaller scale"
        )
    return points


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("vd,vd->v", vectors, vectors)


def _sqrt_upper_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_dists) * (1 + _ROUNDING_TOLERANCE)


def _sqrt_lower_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_dists) * (1 - _ROUNDING_TOLERANCE)
