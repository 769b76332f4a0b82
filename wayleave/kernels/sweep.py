"""Decompose the windows of a batch into trapezoids that no edge passes through.

Vertical lines through every vertex and crossing divide a window into slabs. Within a slab the
edges are vertically ordered, so a running count from the bottom determines which layers cover
the trapezoid between adjacent edges. All rows of the batch are swept at once.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from wayleave.kernels.arrays import (
    expand_counts,
    argsort_within_groups,
    run_bounds,
    run_starts,
    cluster_within_tolerance,
    stable_argsort,
)
from wayleave.kernels.edges import Edges

# In metres. Smaller differences are floating-point error in projected coordinates stored as doubles.
NOISE_TOLERANCE = 1e-8
_FAR_COORDINATE = 1e30


class Trapezoids(NamedTuple):
    """Regions between a lower and an upper edge, ordered bottom to top within each slab."""

    row: np.ndarray
    slab: np.ndarray
    layers: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lower_edge: np.ndarray
    lower_left: np.ndarray
    lower_right: np.ndarray
    upper_edge: np.ndarray
    upper_left: np.ndarray
    upper_right: np.ndarray

    def take(self, selector: np.ndarray) -> "Trapezoids":
        return self._make(column[selector] for column in self)

    def areas(self, i: np.ndarray) -> np.ndarray:
        heights = (self.upper_left[i] - self.lower_left[i]) + (
            self.upper_right[i] - self.lower_right[i]
        )
        return np.maximum(heights, 0.0) * (self.right[i] - self.left[i]) / 2


def sweep(layers: Sequence[Edges], width: np.ndarray, height: np.ndarray) -> Trapezoids:
    """Return each row's trapezoids; bit i of their `layers` field is set where layer i covers them within the window.

    A patch's interior follows the even-odd rule over its rings. A layer is the union of its patches.
    """
    clipped_layers = [
        _clip_edges(edges, width, height)
        for edges in (*layers, _window_edges(width, height))
    ]
    layer = np.repeat(
        np.arange(len(clipped_layers), dtype=np.int8),
        [len(clipped.row) for clipped in clipped_layers],
    )
    edges = reduce(Edges.extend, clipped_layers)
    slab, edge, left, right, y_left, y_right = map(
        np.concatenate, zip(*_iter_noncrossing_slabs(edges, width))
    )

    # Scanning a slab from bottom to top, a patch's edges alternately mark entry (+1) and exit (-1).
    depth_delta = np.empty(len(edge), dtype=np.int8)
    depth_delta[stable_argsort(edges.patch[edge])] = np.tile(
        np.array([1, -1], dtype=np.int8), len(edge) // 2
    )
    edge_layer = layer[edge]
    *covered, in_window = (
        np.cumsum(depth_delta * (edge_layer == i), dtype=np.int32) > 0
        for i in range(len(clipped_layers))
    )
    layer_bits = sum(
        (inside & in_window).view(np.uint8) << i for i, inside in enumerate(covered)
    )
    lower_columns = (
        edges.row[edge],
        slab,
        layer_bits,
        left,
        right,
        edge,
        y_left,
        y_right,
    )
    return Trapezoids(
        *(column[:-1] for column in lower_columns), edge[1:], y_left[1:], y_right[1:]
    )


def _window_edges(width: np.ndarray, height: np.ndarray) -> Edges:
    """Return the bottom and top edges of each window as an additional layer."""
    row = np.repeat(np.arange(len(width)), 2)
    y = height[row] * (np.arange(len(row)) & 1)
    return Edges(row, row, row, np.zeros(len(row)), y, width[row], y)


def _clip_edges(edges: Edges, width: np.ndarray, height: np.ndarray) -> Edges:
    """Orient edges left to right, drop those outside the window's x range and collapse runs above or below it."""
    y_max = height[edges.row]
    side = (np.minimum(edges.ay, edges.by) > y_max) * 1 - (
        np.maximum(edges.ay, edges.by) < 0
    )
    first, last = run_bounds(run_starts(edges.ring, side) | (side == 0))
    side, row = side[first], edges.row[first]
    ax, ay = edges.ax[first], np.where(side, side * _FAR_COORDINATE, edges.ay[first])
    bx, by = edges.bx[last], np.where(side, side * _FAR_COORDINATE, edges.by[last])
    flip = ax > bx
    ax, ay, bx, by = (
        np.where(flip, q, p) for p, q in ((ax, bx), (ay, by), (bx, ax), (by, ay))
    )
    clipped = Edges(row, edges.patch[first], edges.ring[first], ax, ay, bx, by)
    return clipped.take((bx > 0) & (ax < width[row]) & (ax < bx))


def _iter_noncrossing_slabs(
    edges: Edges, width: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield slabs with their edges sorted bottom to top, splitting any slab in which edges cross.

    Only adjacent edges are compared, which avoids enumerating all edge pairs.
    """
    x_max = width[edges.row]
    endpoint_x = np.concatenate(
        [np.maximum(edges.ax, 0.0), np.minimum(edges.bx, x_max)]
    )
    line, representative = cluster_within_tolerance(
        np.tile(edges.row, 2), endpoint_x, NOISE_TOLERANCE
    )
    lines = endpoint_x[representative]
    first, stop = np.split(line, 2)
    ax = np.where(edges.ax < 0, edges.ax, lines[first])
    run = np.where(edges.bx > x_max, edges.bx, lines[stop]) - ax
    rise = edges.by - edges.ay

    edge, slab_id_offset = np.arange(len(ax)), 0
    while True:
        item, offset = expand_counts(stop - first)
        slab, edge = first[item] + offset, edge[item]
        x, y, dx, dy = ax[edge], edges.ay[edge], run[edge], rise[edge]
        y_left, y_right = (y + dy * ((lines[i] - x) / dx) for i in (slab, slab + 1))
        order = argsort_within_groups(slab, y_left + y_right)
        slab, edge, y_left, y_right = (
            slab[order],
            edge[order],
            y_left[order],
            y_right[order],
        )

        crossing_slab, crossing_x = _find_crossings(slab, lines, y_left, y_right)
        has_crossing = np.zeros(len(lines), dtype=bool)
        has_crossing[crossing_slab] = True
        needs_split = has_crossing[slab]
        resolved = np.flatnonzero(~needs_split)
        resolved_slab = slab[resolved]
        yield resolved_slab + slab_id_offset, edge[resolved], lines[
            resolved_slab
        ], lines[resolved_slab + 1], y_left[resolved], y_right[resolved]
        if not len(crossing_slab):
            return

        slab_id_offset += len(lines)
        slabs_to_split = np.flatnonzero(has_crossing)
        parent = np.concatenate([slabs_to_split, slabs_to_split, crossing_slab])
        split_x = np.concatenate(
            [lines[slabs_to_split], lines[slabs_to_split + 1], crossing_x]
        )
        _, representative = cluster_within_tolerance(parent, split_x, NOISE_TOLERANCE)
        lines, parent = split_x[representative], parent[representative]
        edge, slab = edge[needs_split], slab[needs_split]
        first = np.searchsorted(parent, slab)
        stop = np.searchsorted(parent, slab, "right") - 1


def _find_crossings(slab, lines, y_left, y_right) -> tuple[np.ndarray, np.ndarray]:
    """Return the slab and x coordinate wherever adjacent edges cross by more than `NOISE_TOLERANCE`."""
    gap_left = np.diff(y_left)
    gap_right = np.diff(y_right)
    pair = np.flatnonzero(
        (slab[1:] == slab[:-1]) & (np.minimum(gap_left, gap_right) < -NOISE_TOLERANCE)
    )
    pair = pair[np.maximum(gap_left[pair], gap_right[pair]) > 0]
    left = lines[slab[pair]]
    right = lines[slab[pair] + 1]
    x = left + (right - left) * gap_left[pair] / (gap_left[pair] - gap_right[pair])
    is_interior = (x - left > NOISE_TOLERANCE) & (right - x > NOISE_TOLERANCE)
    return slab[pair[is_interior]], x[is_interior]
