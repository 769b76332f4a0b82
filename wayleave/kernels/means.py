"""Lloyd's k-means on the points of one block."""

import numpy as np

_MAX_ITERATIONS = 100


def refine_clusters(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, initial_labels: np.ndarray
) -> np.ndarray:
    """Refine the cluster assignments of distinct, weighted points; every cluster keeps at least one point."""
    cluster_ids, labels = np.unique(initial_labels, return_inverse=True)
    for _ in range(_MAX_ITERATIONS):
        cluster_weight = np.bincount(labels, weight)
        centroid_x = np.bincount(labels, weight * x) / cluster_weight
        centroid_y = np.bincount(labels, weight * y) / cluster_weight
        distance_sq = (x[:, None] - centroid_x) ** 2 + (y[:, None] - centroid_y) ** 2
        nearest = distance_sq.argmin(axis=1)
        weighted_error = weight * distance_sq.min(axis=1)
        for empty_cluster in np.setdiff1d(np.arange(len(cluster_ids)), nearest):
            can_reassign = np.bincount(nearest)[nearest] > 1
            nearest[np.where(can_reassign, weighted_error, -1.0).argmax()] = (
                empty_cluster
            )
        if np.array_equal(nearest, labels):
            break
        labels = nearest
    return cluster_ids[labels]
