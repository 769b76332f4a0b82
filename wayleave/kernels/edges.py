"""Represent the boundaries of a batch of patches as flat edge arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wayleave.kernels.arrays import run_bounds, run_starts

CAP_CHORDS = 16
_MARGIN = 1e-6


class Edges(NamedTuple):
    """Directed edges, grouped by ring, with coordinates relative to their row's origin."""

    row: np.ndarray
    patch: np.ndarray
    ring: np.ndarray
    ax: np.ndarray
    ay: np.ndarray
    bx: np.ndarray
    by: np.ndarray

    def take(self, selector: np.ndarray) -> "Edges":
        index = np.flatnonzero(selector) if selector.dtype == bool else selector
        return self._make(column[index] for column in self)

    def extend(self, other: "Edges") -> "Edges":
        """Return both edge sets concatenated, offsetting the patch and ring IDs of `other` to follow these."""
        other = other._replace(
            patch=other.patch + self.patch.max(initial=-1) + 1,
            ring=other.ring + self.ring.max(initial=-1) + 1,
        )
        return self._make(map(np.concatenate, zip(self, other)))


class Windows(NamedTuple):
    """The coordinate origin and clipping window size of each row."""

    x: np.ndarray
    y: np.ndarray
    width: np.ndarray
    height: np.ndarray


def read_patches(column: pa.ListArray, windows: Windows) -> Edges:
    """Decode a column of patch lists. Translating to the window origin keeps projected coordinates precise."""
    row, patches = _unnest(column)
    patch_of_ring, rings = _unnest(patches.field("rings"))
    ring, points = _unnest(rings)
    patch = patch_of_ring[ring]
    x = _field_to_numpy(points, "x") - windows.x[row[patch]]
    y = _field_to_numpy(points, "y") - windows.y[row[patch]]
    a = np.flatnonzero(ring[:-1] == ring[1:])
    ring_edges = Edges(row[patch[a]], patch[a], ring[a], x[a], y[a], x[a + 1], y[a + 1])

    capsule_idx = np.flatnonzero(
        patches.field("rings").is_null().to_numpy(zero_copy_only=False)
    )
    return (
        ring_edges.extend(
            _capsule_edges(row[capsule_idx], patches.take(capsule_idx), windows)
        )
        if len(capsule_idx)
        else ring_edges
    )


def max_edge_counts(column: pa.ListArray) -> np.ndarray:
    """Return an upper bound on the decoded edge count for each row of a column of patch lists."""
    row, patches = _unnest(column)
    patch_of_ring, rings = _unnest(patches.field("rings"))
    point_counts = np.bincount(
        patch_of_ring, rings.value_lengths().to_numpy(), len(patches)
    )
    return np.bincount(
        row, np.where(point_counts > 0, point_counts, 2 * CAP_CHORDS + 2), len(column)
    )


def _capsule_edges(
    row: np.ndarray, capsules: pa.StructArray, windows: Windows
) -> Edges:
    """Buffer each segment into a rectangle with two round end caps, approximated by equal-length chords.

    Points are represented as complex numbers. Cap vertices that can't affect the union within
    the window are dropped, which removes most of them in a chain of road segments.
    """
    ax, ay, bx, by, radius = (
        _field_to_numpy(capsules, name) for name in ("ax", "ay", "bx", "by", "r")
    )
    endpoints = (
        np.column_stack([ax + 1j * ay, bx + 1j * by])
        - (windows.x + 1j * windows.y)[row, None]
    )
    row, radius, centre, axis = (
        np.repeat(row, 2),
        np.repeat(radius, 2),
        endpoints.ravel(),
        (endpoints - endpoints[:, ::-1]).ravel(),
    )
    rotations = np.exp(1j * np.linspace(-np.pi / 2, np.pi / 2, CAP_CHORDS + 1))
    rotations[[0, -1]] = -1j, 1j
    cap_offsets = ((axis.real / abs(axis) + 1j * (axis.imag / abs(axis))) * radius)[
        :, None
    ] * rotations

    nearest = np.clip(centre.real, 0, windows.width[row]) + 1j * np.clip(
        centre.imag, 0, windows.height[row]
    )
    in_window = np.flatnonzero(abs(centre - nearest) <= radius + _MARGIN)
    redundant = np.ones(cap_offsets.shape, dtype=bool)
    redundant[in_window] = _interior_cap_mask(
        *(values[in_window] for values in (row, centre, axis, radius, cap_offsets))
    )
    required = np.ones(cap_offsets.shape, dtype=bool)
    required[:, 1:-1] = ~(redundant[:, :-2] & redundant[:, 1:-1] & redundant[:, 2:])

    cap = np.nonzero(required)[0]
    start = centre[cap] + cap_offsets[required]
    patch = cap // 2
    first, last = run_bounds(run_starts(patch))
    end = np.roll(start, -1)
    end[last] = start[first]
    return Edges(row[cap], patch, patch, start.real, start.imag, end.real, end.imag)


def _interior_cap_mask(row, centre, axis, radius, cap_offsets) -> np.ndarray:
    """Flag cap vertices more than `_MARGIN` inside the rectangle of another segment ending at the cap's centre."""
    order = np.lexsort((np.angle(axis), centre.imag, centre.real, row))
    starts = run_starts(row[order], centre[order])
    junction = np.empty(len(order), dtype=np.int64)
    junction[order] = np.cumsum(starts) - 1
    first, last = (order[bound[junction]] for bound in run_bounds(starts))
    adjacent = np.where(
        abs(np.angle(axis[first] / axis)) > abs(np.angle(axis[last] / axis)),
        first,
        last,
    )[:, None]
    length = abs(axis[adjacent])
    local_coords = cap_offsets * (length / -axis[adjacent])
    return (
        (local_coords.real > _MARGIN)
        & (local_coords.real < length - _MARGIN)
        & (abs(local_coords.imag) < radius[adjacent] - _MARGIN)
    )


def _unnest(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def _field_to_numpy(structs: pa.StructArray, name: str) -> np.ndarray:
    return structs.field(name).to_numpy(zero_copy_only=False)
