"""Grouping, sorting and connected components on flat arrays."""

import numpy as np


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index i `counts[i]` times; return the repeated indices and their offsets within each run."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def stable_argsort(group: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of small non-negative integers."""
    return np.sort((group.astype(np.int64) << 32) | np.arange(len(group))) & 0xFFFFFFFF


def argsort_within_groups(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Return the indices that sort by group, then value; several times faster than `np.lexsort`."""
    by_value = np.argsort(value)
    return by_value[stable_argsort(group[by_value])]


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element and wherever any key differs from its previous value."""
    starts = np.ones(len(keys[0]), dtype=bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def run_bounds(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run, given a mask of run starts."""
    return np.flatnonzero(starts), np.flatnonzero(np.roll(starts, -1))


def cluster_within_tolerance(
    group: np.ndarray, value: np.ndarray, tolerance: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster each group's sorted values, merging neighbours that are within either one's `tolerance`.

    Returns each value's cluster ID, in (group, value) order, and the index of a lowest-tolerance member per cluster.
    """
    order = argsort_within_groups(group, value)
    tolerance = np.broadcast_to(tolerance, value.shape)[order]
    starts = run_starts(group[order])
    starts[1:] |= np.diff(value[order]) > np.maximum(tolerance[1:], tolerance[:-1])
    sorted_cluster = np.cumsum(starts) - 1
    cluster = np.empty(len(order), dtype=np.int64)
    cluster[order] = sorted_cluster
    min_tolerance_idx = np.flatnonzero(
        tolerance
        == np.minimum.reduceat(tolerance, np.flatnonzero(starts))[sorted_cluster]
    )
    return (
        cluster,
        order[min_tolerance_idx[run_starts(sorted_cluster[min_tolerance_idx])]],
    )


def component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes 0 to num_nodes - 1 and edges a[i]-b[i]."""
    root = np.arange(num_nodes)
    while True:
        a, b = root[a], root[b]
        unmerged = a != b
        if not unmerged.any():
            return root
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
