"""Detect zero-area intersections: touching boundaries and crossing edges."""

from collections.abc import Iterator

import numpy as np

from wayleave.kernels.arrays import expand_counts, run_starts, stable_argsort
from wayleave.kernels.edges import Edges
from wayleave.kernels.sweep import NOISE_TOLERANCE

_PAIR_BATCH_SIZE = 1 << 20


def intersects(
    left: Edges, right: Edges, width: np.ndarray, height: np.ndarray
) -> np.ndarray:
    """Check, within each row's window, whether the boundaries intersect or a ring of `left` starts inside `right`."""
    starts = left.take(run_starts(left.ring))
    starts = starts._replace(bx=starts.ax, by=starts.ay)
    found = _encloses(right, starts.take(_in_window(starts, width, height)), len(width))
    left, right = (
        edges.take(_in_window(edges, width, height)) for edges in (left, right)
    )
    combined = left.extend(right)
    for i, j in _iter_candidate_pairs(combined):
        is_cross_layer = (i < len(left.row)) != (j < len(left.row))
        p = combined.take(i[is_cross_layer])
        q = combined.take(j[is_cross_layer])
        edge_point_pairs = (
            (p, q.ax, q.ay),
            (p, q.bx, q.by),
            (q, p.ax, p.ay),
            (q, p.bx, p.by),
        )
        distance = np.minimum.reduce(
            [_point_edge_distance(*pair) for pair in edge_point_pairs]
        )
        found[p.row[(distance <= NOISE_TOLERANCE) | _cross(p, q)]] = True
    return found


def count_crossings(edges: Edges, num_rows: int) -> np.ndarray:
    """Count the edge pairs in each row that intersect at exactly one point, excluding endpoints."""
    counts = np.zeros(num_rows, dtype=np.int64)
    for i, j in _iter_candidate_pairs(edges):
        counts += np.bincount(
            edges.row[i[_cross(edges.take(i), edges.take(j))]], minlength=num_rows
        )
    return counts


def _iter_candidate_pairs(edges: Edges) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of same-row edge pairs whose bounding boxes intersect, found by sorting along x."""
    if not len(edges.row):
        return
    x0, y0, x1, y1 = _edge_bboxes(edges)
    shift = edges.row * (x1.max() - x0.min() + 1.0)
    order = np.argsort(x0 + shift)
    upper_bound = np.nextafter(x1 + NOISE_TOLERANCE + shift, np.inf)
    candidate_counts = (
        np.searchsorted((x0 + shift)[order], upper_bound[order], "right")
        - np.arange(len(order))
        - 1
    )
    batch_starts = np.flatnonzero(
        run_starts(np.cumsum(candidate_counts) // _PAIR_BATCH_SIZE)
    )
    for batch in np.split(np.arange(len(order)), batch_starts[1:]):
        item, offset = expand_counts(candidate_counts[batch])
        i = order[batch[item]]
        j = order[batch[item] + offset + 1]
        overlaps_y = (y0[i] <= y1[j] + NOISE_TOLERANCE) & (
            y0[j] <= y1[i] + NOISE_TOLERANCE
        )
        yield i[overlaps_y], j[overlaps_y]


def _encloses(boundary: Edges, probes: Edges, num_rows: int) -> np.ndarray:
    """Check, per row, whether any probe starts inside a patch, using ray casting with the even-odd rule."""
    counts = np.bincount(boundary.row, minlength=num_rows)
    probe, offset = expand_counts(counts[probes.row])
    edge = stable_argsort(boundary.row)[
        (np.cumsum(counts) - counts)[probes.row[probe]] + offset
    ]
    spans_y = (boundary.ay[edge] > probes.ay[probe]) != (
        boundary.by[edge] > probes.ay[probe]
    )
    probe = probe[spans_y]
    edges = boundary.take(edge[spans_y])
    crossed = (_orientation(edges, probes.ax[probe], probes.ay[probe]) > 0) == (
        edges.by > edges.ay
    )
    pair_key, crossings = np.unique(
        probe[crossed] << 32 | edges.patch[crossed], return_counts=True
    )
    found = np.zeros(num_rows, dtype=bool)
    found[probes.row[pair_key[crossings % 2 == 1] >> 32]] = True
    return found


def _edge_bboxes(e: Edges) -> tuple[np.ndarray, ...]:
    return (
        np.minimum(e.ax, e.bx),
        np.minimum(e.ay, e.by),
        np.maximum(e.ax, e.bx),
        np.maximum(e.ay, e.by),
    )


def _in_window(edges: Edges, width: np.ndarray, height: np.ndarray) -> np.ndarray:
    x0, y0, x1, y1 = _edge_bboxes(edges)
    return (
        np.maximum.reduce([-x1, -y1, x0 - width[edges.row], y0 - height[edges.row]])
        <= 2 * NOISE_TOLERANCE
    )


def _orientation(e: Edges, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sign((e.bx - e.ax) * (y - e.ay) - (e.by - e.ay) * (x - e.ax))


def _cross(p: Edges, q: Edges) -> np.ndarray:
    q_straddles_p = _orientation(p, q.ax, q.ay) * _orientation(p, q.bx, q.by) < 0
    return q_straddles_p & (
        _orientation(q, p.ax, p.ay) * _orientation(q, p.bx, p.by) < 0
    )


def _point_edge_distance(e: Edges, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    dx = e.bx - e.ax
    dy = e.by - e.ay
    px = x - e.ax
    py = y - e.ay
    t = np.clip(
        (px * dx + py * dy) / np.maximum(dx * dx + dy * dy, NOISE_TOLERANCE**2),
        0.0,
        1.0,
    )
    return np.hypot(px - t * dx, py - t * dy)
