"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 10

# Branches are ranked by an optimistic estimate of their best leaf's score: this many standard
# deviations above the centroid's score.
_OPTIMISM_FACTOR = 2.0


@dataclass(frozen=True, eq=False)
class KMeansTree:
    """A k-means tree with its nodes stored in breadth-first order.

    The children of node n are ``range(bounds[n], bounds[n + 1])``. ``spreads`` holds the standard
    deviation of each node's leaves around its centroid along a single direction.
    """

    centres: np.ndarray
    spreads: np.ndarray
    bounds: list[int]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Split a sample by k-means until each leaf has at most ``leaf_size`` distinct vectors."""
        rng = np.random.default_rng(0)
        sample = (
            np.unique(sample, axis=0) if len(sample) else np.zeros((1, sample.shape[1]))
        )
        members = [np.arange(len(sample))]
        centroids = [sample.mean(axis=0)]
        bounds = [1]
        for indices in members:
            if len(indices) > leaf_size:
                num_clusters = min(
                    branching, len(indices), math.ceil(2 * len(indices) / leaf_size)
                )
                means = _kmeans(sample[indices], num_clusters, rng)
                labels = _find_nearest_centroids(sample[indices], means)
                if len(unique_labels := np.unique(labels)) > 1:
                    members.extend(indices[labels == label] for label in unique_labels)
                    centroids.extend(means[unique_labels])
            bounds.append(len(members))

        centroids = np.array(centroids)
        variances = np.zeros(len(members))
        for node in reversed(range(len(members))):
            if len(children := np.arange(bounds[node], bounds[node + 1])):
                mean_sq_diffs = np.square(centroids[children] - centroids[node]).mean(
                    axis=1
                )
                variances[node] = np.mean(mean_sq_diffs + variances[children])
        return cls(centroids, np.sqrt(variances), bounds)

    @property
    def width(self) -> int:
        """The number of leading vector dimensions used to traverse the tree."""
        return self.centres.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            start, end = self.bounds[node : node + 2]
            if start < end:
                nearest = _find_nearest_centroids(
                    vectors[rows, : self.width], self.centres[start:end]
                )
                stack += [
                    (start + child, rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves, best first by estimated inner product with the query."""
        query = query[: self.width]
        margin = _OPTIMISM_FACTOR * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            start = self.bounds[node]
            end = self.bounds[node + 1]
            if start == end:
                yield node
                continue
            scores = self.centres[start:end] @ query + margin * self.spreads[start:end]
            for entry in zip((-scores).tolist(), range(start, end)):
                heapq.heappush(queue, entry)


def _kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = vectors[rng.choice(len(vectors), num_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _find_nearest_centroids(vectors, centroids)
        membership = (np.unique(labels)[:, None] == labels).astype(np.float64)
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centroids


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(
        vectors @ centroids.T - np.square(centroids).sum(axis=1) / 2, axis=1
    )
