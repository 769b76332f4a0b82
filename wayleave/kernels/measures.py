"""Geometric measures computed on an overlay of patch layers."""

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from wayleave.kernels.arrays import run_bounds, run_starts
from wayleave.kernels.contact import count_crossings, intersects
from wayleave.kernels.edges import Windows, max_edge_counts, read_patches
from wayleave.kernels.outline import union_dense_patches, trace_polygons
from wayleave.kernels.sweep import Trapezoids, sweep

_EDGE_BATCH_SIZE = 100_000
_OVERLAP_THRESHOLD = 1e-6


class LayerOverlay:
    """An overlay of a batch's layers within each row's window, swept at most once for all measures."""

    def __init__(self, batch: pa.RecordBatch, layers: Sequence[str]):
        x0, y0, x1, y1 = (
            batch["window"].field(name).to_numpy() for name in ("x0", "y0", "x1", "y1")
        )
        self.size = np.maximum(x1 - x0, 0.0), np.maximum(y1 - y0, 0.0)
        self.windows = Windows(x0, y0, *self.size)
        self.rows = batch.num_rows
        self.edges = {name: read_patches(batch[name], self.windows) for name in layers}

    @cached_property
    def trapezoids(self) -> Trapezoids:
        return sweep(
            [union_dense_patches(edges, *self.size) for edges in self.edges.values()],
            *self.size,
        )

    def choose(self, inside: Sequence[str], outside: Sequence[str]) -> np.ndarray:
        layer_bits = {name: 1 << i for i, name in enumerate(self.edges)}
        include_bits, exclude_bits = (
            sum(layer_bits[name] for name in names) for names in (inside, outside)
        )
        return self.trapezoids.layers & (include_bits | exclude_bits) == include_bits

    def area(self, selected: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero(selected)
        return np.bincount(
            self.trapezoids.row[indices], self.trapezoids.areas(indices), self.rows
        ).astype(np.float64)


class Measure:
    """Base class for measures of the intersection of the `inside` layers, minus an optional `outside` layer."""

    sql_type: str

    def __init__(self, *inside: str, outside: str | None = None):
        self.inside = inside
        self.outside = (outside,) if outside else ()

    def evaluate(self, overlay: LayerOverlay) -> pa.Array:
        raise NotImplementedError


class Area(Measure):
    """The area of the selected region."""

    sql_type = "double"

    def evaluate(self, overlay: LayerOverlay) -> pa.Array:
        return pa.array(overlay.area(overlay.choose(self.inside, self.outside)))


class Outline(Measure):
    """The selected region as polygons, one per connected component."""

    sql_type = "array<array<array<struct<x:double,y:double>>>>"

    def evaluate(self, overlay: LayerOverlay) -> pa.Array:
        return trace_polygons(
            overlay.trapezoids, overlay.choose(self.inside, self.outside)
        ).to_arrow(overlay.windows)


class Meets(Measure):
    """Whether two layers intersect. Only the first may contain degenerate (zero-area) rings."""

    sql_type = "boolean"

    def evaluate(self, overlay: LayerOverlay) -> pa.Array:
        has_overlap = overlay.area(overlay.choose(self.inside, ())) > _OVERLAP_THRESHOLD
        left, right = (
            overlay.edges[name].take(~has_overlap[overlay.edges[name].row])
            for name in self.inside
        )
        return pa.array(has_overlap | intersects(left, right, *overlay.size))


class Crossings(Measure):
    """The number of crossing edge pairs in one layer, including those outside the window."""

    sql_type = "bigint"

    def evaluate(self, overlay: LayerOverlay) -> pa.Array:
        return pa.array(count_crossings(overlay.edges[self.inside[0]], overlay.rows))


def measure_batch(
    batch: pa.RecordBatch,
    layers: Sequence[str],
    passthrough_cols: Sequence[str],
    measures: Mapping[str, Measure],
) -> Iterator[pa.RecordBatch]:
    """Evaluate the measures in chunks to keep task memory usage bounded."""
    cumulative_edges = np.cumsum(sum(max_edge_counts(batch[name]) for name in layers))
    for first, last in zip(
        *run_bounds(run_starts(cumulative_edges // _EDGE_BATCH_SIZE))
    ):
        chunk = batch.slice(first, last - first + 1)
        overlay = LayerOverlay(chunk, layers)
        values = [measure.evaluate(overlay) for measure in measures.values()]
        yield pa.RecordBatch.from_arrays(
            [chunk[name] for name in passthrough_cols] + values,
            [*passthrough_cols, *measures],
        )
