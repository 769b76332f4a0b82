"""Merge selected trapezoids into polygons with an exterior ring and holes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wayleave.kernels.arrays import (
    component_roots,
    expand_counts,
    argsort_within_groups,
    run_bounds,
    run_starts,
    cluster_within_tolerance,
)
from wayleave.kernels.edges import Edges, Windows
from wayleave.kernels.sweep import NOISE_TOLERANCE, Trapezoids, sweep

# In metres. Polygons or gaps thinner than this are slivers between two copies of a boundary, not real features.
SLIVER_TOLERANCE = 10 * NOISE_TOLERANCE
_MAX_SNAP_DISTANCE = 5e-4
_MERGE_FAN_IN = 6
_DENSE_ROW_THRESHOLD = 2 * _MERGE_FAN_IN


class Polygons(NamedTuple):
    """Vertices of closed rings, ordered by row, polygon and ring; exterior rings come before holes."""

    row: np.ndarray
    polygon: np.ndarray
    ring: np.ndarray
    x: np.ndarray
    y: np.ndarray

    def to_arrow(self, windows: Windows) -> pa.ListArray:
        """Return one list of polygons per row, translated back to map coordinates."""
        nested = pa.StructArray.from_arrays(
            [self.x + windows.x[self.row], self.y + windows.y[self.row]], ["x", "y"]
        )
        first_vertices = np.arange(len(self.row))
        for level in (self.ring, self.polygon):
            starts = np.flatnonzero(run_starts(level[first_vertices]))
            nested = pa.ListArray.from_arrays(
                np.append(starts, len(first_vertices)).astype(np.int32), nested
            )
            first_vertices = first_vertices[starts]
        offsets = np.searchsorted(
            self.row[first_vertices], np.arange(len(windows.x) + 1)
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), nested)


def trace_polygons(trapezoids: Trapezoids, selected: np.ndarray) -> Polygons:
    """Trace one polygon per connected component of the selection; parts touching only at a point stay separate."""
    blocks = _stack(trapezoids, selected)
    num_blocks = len(blocks.row)
    corner_row = np.tile(blocks.row, 4)
    corner_x = np.concatenate([blocks.left, blocks.right, blocks.right, blocks.left])
    corner_y = np.concatenate(
        [blocks.lower_left, blocks.lower_right, blocks.upper_right, blocks.upper_left]
    )
    lower_tol, upper_tol = np.minimum(_height_errors(blocks), _MAX_SNAP_DISTANCE)
    node, representative = cluster_within_tolerance(
        cluster_within_tolerance(corner_row, corner_x, 0.0)[0],
        corner_y,
        np.concatenate([lower_tol, lower_tol, upper_tol, upper_tol]),
    )
    row = corner_row[representative]
    x = corner_x[representative]
    y = corner_y[representative]

    tail, head, source, successor = _build_boundary_edges(
        blocks, np.split(node, 4), len(representative)
    )
    ring = component_roots(len(tail), np.arange(len(tail)), successor)
    # A block's lower and upper edges bound the same polygon, which links holes to their exterior ring.
    polygon = component_roots(
        len(tail), ring[:num_blocks], ring[num_blocks : 2 * num_blocks]
    )[ring]
    signed_area = np.bincount(ring, x[tail] * y[head] - x[head] * y[tail])[ring]

    is_vertex = np.empty(len(tail), dtype=bool)
    is_vertex[successor] = source != source[successor]
    output_idx = np.flatnonzero(is_vertex & (np.bincount(ring, is_vertex)[ring] >= 3))
    sort_keys = (
        -_steps_to_ring_end(successor, ring),
        ring,
        -signed_area,
        polygon,
        row[tail],
    )
    output_idx = output_idx[np.lexsort([key[output_idx] for key in sort_keys])]
    first, last = run_bounds(run_starts(ring[output_idx]))
    output_idx = np.insert(output_idx, last + 1, output_idx[first])
    return Polygons(
        row[tail[output_idx]],
        polygon[output_idx],
        ring[output_idx],
        x[tail[output_idx]],
        y[tail[output_idx]],
    )


def union_dense_patches(edges: Edges, width: np.ndarray, height: np.ndarray) -> Edges:
    """Apply a cascaded union to the patches of dense rows, merging small groups of nearby patches first.

    Interior edges are removed early, so n overlapping patches cost about O(n log n) instead of O(n^3).
    """
    while True:
        starts = run_starts(edges.patch)
        first_edges = edges.take(starts)
        is_dense = (
            np.bincount(first_edges.row, minlength=len(width)) > _DENSE_ROW_THRESHOLD
        )
        if not is_dense.any():
            return edges
        extent = np.maximum(np.maximum(width, height), 1.0)[first_edges.row]
        order = argsort_within_groups(
            first_edges.row, _z_order(first_edges.ax / extent, first_edges.ay / extent)
        )
        is_group_start = (
            expand_counts(np.bincount(first_edges.row))[1] % _MERGE_FAN_IN == 0
        )
        group = np.empty(len(order), dtype=np.int64)
        group[order] = np.cumsum(is_group_start) - 1
        group_row = first_edges.row[order][is_group_start]

        grouped_edges = edges._replace(row=group[np.cumsum(starts) - 1]).take(
            is_dense[edges.row]
        )
        trapezoids = sweep([grouped_edges], width[group_row], height[group_row])
        group, _, ring, x, y = trace_polygons(trapezoids, trapezoids.layers & 1 == 1)
        a = np.flatnonzero(ring[:-1] == ring[1:])
        merged_edges = Edges(
            group_row[group[a]], group[a], ring[a], x[a], y[a], x[a + 1], y[a + 1]
        )
        edges = edges.take(~is_dense[edges.row]).extend(merged_edges)


def _height_errors(trapezoids: Trapezoids) -> list[np.ndarray]:
    """Return the y error bounds of the lower and upper edges. A steep edge amplifies the error in x."""
    rises = (
        trapezoids.lower_right - trapezoids.lower_left,
        trapezoids.upper_right - trapezoids.upper_left,
    )
    return [
        SLIVER_TOLERANCE
        + NOISE_TOLERANCE * abs(rise) / (trapezoids.right - trapezoids.left)
        for rise in rises
    ]


def _stack(trapezoids: Trapezoids, selected: np.ndarray) -> Trapezoids:
    """Merge vertically adjacent selected trapezoids into blocks, ignoring slivers."""
    thickness = np.maximum(
        trapezoids.upper_left - trapezoids.lower_left,
        trapezoids.upper_right - trapezoids.lower_right,
    )
    non_slivers = np.flatnonzero(thickness > np.minimum(*_height_errors(trapezoids)))
    first, last = (
        non_slivers[i]
        for i in run_bounds(
            run_starts(trapezoids.slab[non_slivers], selected[non_slivers])
        )
    )
    first, last = first[selected[first]], last[selected[first]]
    return trapezoids.take(first)._replace(
        upper_edge=trapezoids.upper_edge[last],
        upper_left=trapezoids.upper_left[last],
        upper_right=trapezoids.upper_right[last],
    )


def _build_boundary_edges(
    blocks: Trapezoids, corners: list[np.ndarray], num_nodes: int
) -> tuple[np.ndarray, ...]:
    """Return the tail, head, source edge and successor of each boundary edge, with the interior on the left.

    The blocks' lower edges come first, followed by their upper edges. Vertical edges shared by
    adjacent blocks run in opposite directions and cancel out.
    """
    lower_left, lower_right, upper_right, upper_left = corners
    net_upward = np.bincount(
        np.concatenate([lower_right, upper_left]), minlength=num_nodes
    )
    net_upward = np.cumsum(
        net_upward
        - np.bincount(np.concatenate([upper_right, lower_left]), minlength=num_nodes)
    )
    up = expand_counts(np.maximum(net_upward, 0))[0]
    down = expand_counts(np.maximum(-net_upward, 0))[0]
    tail = np.concatenate([lower_left, upper_right, up, down + 1])
    head = np.concatenate([lower_right, upper_left, up + 1, down])
    vertical_ids = np.repeat([-1, -2], [len(up), len(down)])
    source = np.concatenate([blocks.lower_edge, blocks.upper_edge, vertical_ids])

    # Rank the edges at each node anticlockwise by direction: south, east side, north, west side.
    block_rank = 2 * np.arange(len(blocks.row))
    north = len(block_rank) * 2 + 1
    vertical_rank = north * (vertical_ids == -1)
    out_rank = np.concatenate(
        [block_rank + 1, 2 * north - block_rank - 1, vertical_rank]
    )
    in_rank = np.concatenate(
        [2 * north - block_rank, block_rank + 2, north - vertical_rank]
    )
    outgoing = argsort_within_groups(tail, out_rank)
    incoming = argsort_within_groups(head, in_rank)

    # Pair each incoming edge with the outgoing edge bounding the same interior sector, so rings never cross.
    first, last = run_bounds(run_starts(tail[outgoing]))
    degree = last - first + 1
    shift = in_rank[incoming[first]] < out_rank[outgoing[first]]
    node, offset = expand_counts(degree)
    successor = np.empty(len(tail), dtype=np.int64)
    successor[incoming] = outgoing[first[node] + (offset - shift[node]) % degree[node]]
    return tail, head, source, successor


def _steps_to_ring_end(successor: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """Count the steps from each edge to its ring's end by pointer doubling; a ring starts at its lowest edge index."""
    is_last = successor == ring
    jump = np.where(is_last, np.arange(len(ring)), successor)
    steps = (~is_last).astype(np.int64)
    while not is_last[jump].all():
        jump, steps = jump[jump], steps + steps[jump]
    return steps


def _z_order(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    grid_x, grid_y = (np.clip(coord * 256, 0, 255).astype(np.int64) for coord in (x, y))
    return sum(
        (grid_x >> bit & 1 | (grid_y >> bit & 1) << 1) << 2 * bit for bit in range(8)
    )
