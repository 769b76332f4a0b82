"""Find the few vertices at which polygon boundaries nearly touch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayleave.kernels.arrays import expand_counts, run_bounds, run_starts

_PAIR_BATCH_SIZE = 200_000


def find_vertices_near_edges(
    cells: pa.RecordBatch, cell_size: float, tolerance: float
) -> pa.RecordBatch:
    """Return kind, num, x and y for each vertex within `tolerance` of a non-incident edge, and for that edge's start.

    An edge shorter than `tolerance` also matches its own endpoints. Each input row is a grid cell, `cell_size` wide,
    whose `members` hold the `num` and closed `rings` of all shapes of one `kind` within `tolerance` of the cell.
    """
    members = cells["members"].flatten()
    rings = members.field("rings").flatten()
    ring = pc.list_parent_indices(rings).to_numpy()
    member = pc.list_parent_indices(members.field("rings")).to_numpy()[ring]
    cell = pc.list_parent_indices(cells["members"]).to_numpy()[member]
    x, y = (rings.flatten().field(axis).to_numpy(zero_copy_only=False) for axis in "xy")

    # Map cells to disjoint intervals of one axis, so each edge spans a contiguous range of the distinct vertices.
    sort_key = (
        np.clip(
            x - cells["cell_x"].to_numpy()[cell] * cell_size, -cell_size, 2 * cell_size
        )
        + 4 * cell_size * cell
    )
    in_cell = (np.floor(x / cell_size) == cells["cell_x"].to_numpy()[cell]) & (
        np.floor(y / cell_size) == cells["cell_y"].to_numpy()[cell]
    )
    order = np.flatnonzero(in_cell)[np.lexsort((y[in_cell], x[in_cell], cell[in_cell]))]
    is_new = run_starts(cell[order], x[order], y[order])
    vertices = order[is_new]
    starts = np.flatnonzero(ring[:-1] == ring[1:])
    low = np.searchsorted(
        sort_key[vertices],
        np.minimum(sort_key[starts], sort_key[starts + 1]) - 2 * tolerance,
    )
    high = np.searchsorted(
        sort_key[vertices],
        np.maximum(sort_key[starts], sort_key[starts + 1]) + 2 * tolerance,
    )

    points = x + 1j * y
    is_close = np.zeros(len(x), dtype=bool)
    for first, last in zip(
        *run_bounds(run_starts(np.cumsum(high - low) // _PAIR_BATCH_SIZE))
    ):
        edge, offset = expand_counts(high[first : last + 1] - low[first : last + 1])
        start = starts[first + edge]
        vertex = vertices[low[first + edge] + offset]
        near = _is_near_edge(
            points[start], points[start + 1], points[vertex], tolerance
        )
        is_close[start[near]] = is_close[vertex[near]] = True
    is_close[order] |= is_close[vertices][np.cumsum(is_new) - 1]
    matches = np.flatnonzero(is_close)
    kind = cells["kind"].take(cell[matches])
    num = members.field("num").take(member[matches])
    return pa.record_batch({"kind": kind, "num": num, "x": x[matches], "y": y[matches]})


def _is_near_edge(
    start: np.ndarray, end: np.ndarray, vertex: np.ndarray, tolerance: float
) -> np.ndarray:
    """Check whether each vertex is within `tolerance` of the paired edge, with points as complex numbers.

    An edge's own endpoints match only if the edge is no longer than `tolerance`.
    """
    edge, to_vertex = end - start, vertex - start
    length_sq = edge.real**2 + edge.imag**2
    t = np.clip(
        (to_vertex * edge.conj()).real / np.where(length_sq > 0, length_sq, 1.0), 0, 1
    )
    residual = to_vertex - t * edge
    return (residual.real**2 + residual.imag**2 <= tolerance**2) & (
        (vertex != start) & (vertex != end) | (length_sq <= tolerance**2)
    )
