"""Partitions unit vectors into overlapping clusters so that every close pair shares at least one cluster.

Each centroid defines a Voronoi cell. The midpoint of a close pair lies in one cell, and both vectors are within half
their distance, the *radius*, of that cell. A vector is therefore assigned to every cluster whose cell is within the
radius. This is correct for any choice of centroids: good ones only reduce replication.
"""

from __future__ import annotations

import numpy as np

# A vector's cluster assignments are stored as a bitmask in one signed long.
_MAX_CLUSTERS = 63
# A centroid is kept only if its vectors average fewer than this many replicas in other clusters.
_MAX_COPIES = 0.25
_ROUNDING_TOLERANCE = 1e-9


def fit_centroids(sample: np.ndarray, radius: float) -> np.ndarray:
    """Return the centroids of well-separated clusters, or a single centroid if there are none.

    Runs k-means on half of the sample, starting with far more centroids than needed. After each iteration, the held-out
    half is used to find clusters that overlap too much with others, and the smallest of those is dropped.
    """
    train, held_out = sample[::2], sample[1::2]
    centroids = _farthest_point_sample(train)
    while True:
        membership = np.eye(len(centroids))[
            _squared_distances(train, centroids).argmin(axis=1)
        ].T
        membership = membership[membership.any(axis=1)]
        centroids = membership @ train / membership.sum(axis=1, keepdims=True)

        labels = _squared_distances(held_out, centroids).argmin(axis=1)
        sizes = np.bincount(labels, minlength=len(centroids))
        replicas = np.bincount(
            labels,
            assign_clusters(held_out, centroids, radius).sum(axis=1) - 1,
            len(centroids),
        )
        overlapping = np.flatnonzero(replicas >= _MAX_COPIES * sizes)
        if len(centroids) == 1 or not len(overlapping):
            return centroids
        centroids = np.delete(
            centroids, overlapping[sizes[overlapping].argmin()], axis=0
        )


def assign_clusters(
    vectors: np.ndarray, centroids: np.ndarray, radius: float
) -> np.ndarray:
    """For each vector, flag the centroids whose bisecting hyperplane with its nearest centroid is within ``radius``."""
    sq_dists = _squared_distances(vectors, centroids)
    pair_dists = np.array(
        [np.linalg.norm(centroids - centroid, axis=1) for centroid in centroids]
    )
    return (
        sq_dists - sq_dists.min(axis=1, keepdims=True)
        <= 2 * radius * pair_dists[sq_dists.argmin(axis=1)] + _ROUNDING_TOLERANCE
    )


def _farthest_point_sample(vectors: np.ndarray) -> np.ndarray:
    """Select initial centroids by repeatedly taking the vector farthest from those already selected."""
    selected = [0]
    max_similarity = vectors @ vectors[0]
    while len(selected) < min(_MAX_CLUSTERS, len(vectors)):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, vectors @ vectors[selected[-1]])
    return vectors[selected]


def _squared_distances(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return 1 - 2 * unit_vectors @ centroids.T + (centroids**2).sum(axis=1)
