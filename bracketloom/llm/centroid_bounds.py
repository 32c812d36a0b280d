"""Exact nearest-centroid assignment for blocks of integer vectors, pruned with ns-bounds (Newling and Fleuret, 2016).

Each vector stores an upper bound on the distance to its centroid and a lower bound on the distance to any other,
along with the round in which each was computed. Drift is never accumulated into the stored bounds. Instead, a bound
is loosened on use by a centroid's net displacement since that round. This norm of the summed updates is at most
the sum of their norms, and much smaller for a centroid that oscillates around one position.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

UNASSIGNED = -1

BOUNDS = np.dtype(
    [
        ("cluster", "<i4"),
        ("upper", "<f4"),
        ("lower", "<f4"),
        ("upper_round", "<u2"),
        ("lower_round", "<u2"),
        ("rescans", "<u2"),
    ]
)
MAX_ROUNDS = np.iinfo(np.uint16).max - 1

# Widen bounds by more than the float32 rounding error, so that rounding never makes a bound test pass incorrectly.
_UP, _DOWN = 1 + 1e-6, 1 - 1e-6
# Distances are clipped to this value. No lower bound exceeds it, so a clipped upper bound always fails the test.
_MAX_DISTANCE = 1e30


def to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert integral values to Python ints, which cannot overflow."""
    return np.frompyfunc(int, 1, 1)(values)


def _lengths(squared_distances: np.ndarray) -> np.ndarray:
    return np.sqrt(np.minimum(squared_distances, _MAX_DISTANCE**2).astype(np.float64))


def initial_bounds(n_vectors: int) -> np.ndarray:
    """Create bounds for vectors that are not yet assigned to a centroid."""
    bounds = np.zeros(n_vectors, BOUNDS)
    bounds["cluster"] = UNASSIGNED
    return bounds


class Centroids:
    """The latest centroids in a history, with each centroid's displacement since every round so far."""

    def __init__(self, history: Sequence[np.ndarray]):
        self.points = history[-1]
        self._round = len(history) - 1
        self._reach = np.abs(self.points).max()
        self._doubles = self.points.astype(np.float64)
        self.displacements = _UP * np.array(
            [
                _lengths(((previous - self.points) ** 2).sum(axis=1))
                for previous in history
            ]
        )
        sorted_displacements = np.sort(np.pad(self.displacements, ((0, 0), (1, 0))))
        largest = sorted_displacements[:, -1:]
        second_largest = sorted_displacements[:, -2:-1]
        self._furthest_other = np.where(
            self.displacements == largest, second_largest, largest
        )

    def assign(self, vectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return updated bounds with each vector's nearest centroid, breaking ties by the lowest cluster index.

        If a vector fails the bound test, its upper bound is recomputed first. If it still fails, it is compared
        with every centroid. The test uses a strict inequality, so ties are always rescanned.
        """
        bounds, cluster = bounds.copy(), bounds["cluster"]
        lower = bounds["lower"] - self._furthest_other[bounds["lower_round"], cluster]
        needs_update = (
            bounds["upper"] + self.displacements[bounds["upper_round"], cluster]
            >= lower
        )

        rows = np.flatnonzero(needs_update & (lower > 0))
        bounds["upper"][rows] = _UP * _lengths(
            self.distances(vectors[rows], cluster[rows])
        )
        bounds["upper_round"][needs_update] = self._round

        rows = np.flatnonzero(needs_update & (bounds["upper"] >= lower))
        points, centroids = self.exactly(vectors[rows])
        squared_distances = (
            (points**2).sum(axis=1, keepdims=True)
            - 2 * points.dot(centroids.T)
            + (centroids**2).sum(axis=1)
        )
        nearest = np.arange(len(rows)), squared_distances.argmin(axis=1)
        distances = _lengths(squared_distances)
        bounds["cluster"][rows], bounds["upper"][rows] = (
            nearest[1],
            _UP * distances[nearest],
        )
        distances[nearest] = _MAX_DISTANCE
        bounds["lower"][rows], bounds["lower_round"][rows] = (
            _DOWN * distances.min(axis=1),
            self._round,
        )
        bounds["rescans"][rows] += 1
        return bounds

    def distances(self, vectors: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Return the exact squared distance from each vector to the centroid given by ``clusters``."""
        points, centroids = self.exactly(vectors)
        return ((points - centroids[clusters]) ** 2).sum(axis=1)

    def exactly(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return vectors and centroids as float64 if squared distances stay exact, otherwise as Python ints."""
        max_abs_diff = self._reach + max(
            int(vectors.max(initial=0)), -int(vectors.min(initial=0))
        )
        if vectors.shape[1] * max_abs_diff**2 < 2**53:
            return vectors.astype(np.float64), self._doubles
        return to_python_ints(vectors), self.points
