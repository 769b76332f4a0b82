"""The union of any number of patches, stored as a few patches per grid cell, and spatial joins against it.

A dissolved corridor is never built as a single geometry. Areas are additive across cells, so each
shape is measured against the few patches in each of its cells and the results are summed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from wayleave.functions.patches import (
    patches_bbox,
    may_intersect,
    filter_by_bbox,
    region_patch,
)
from wayleave.operators.frames import skew_join, repartition_and_aggregate
from wayleave.operators.grid import (
    CELL_KEY,
    CELL_SIZE,
    Extent,
    cell_box,
    cell_extent,
    exceeds_cell_size,
    join_nearby_patches,
    shape_box_in_cell,
    explode_to_cells,
)
from wayleave.operators.overlay import Area, Meets, Outline, overlay, summed_area
from wayleave.operators.sieve import Sieve
from wayleave.session import materialize

PATCHES_PER_CELL = 512
BROADCAST_BYTES = 32 << 20
_PATCH_BYTES, _POINT_BYTES = 128, 32
# Subcells per cell side, and their overlap in metres. Each subcell is one bit in a large cover's prefilter.
_SQUARES, _SQUARE_MARGIN = 4, 1e-3


@dataclass(frozen=True)
class Cover:
    """Patches keyed by the `by` columns and cell, at most `PATCHES_PER_CELL` per key, and their estimated size."""

    placed: DataFrame
    by: tuple[str, ...]
    cell_size: float
    size_in_bytes: int
    extent: Extent

    def cells(self, name: str) -> DataFrame:
        """Return one row per `by` group and cell, with its patches in the array column `name`."""
        return repartition_and_aggregate(
            self.placed, [*self.by, *CELL_KEY], collect_list("patch").alias(name)
        )

    def around(self, shapes: DataFrame) -> DataFrame:
        """Return one row per region `shape` and cell in which it has a nearby patch."""
        return self._join(shapes, "left_semi")

    def pairs(self, shapes: DataFrame) -> DataFrame:
        """Return one row per region `shape`, cell and nearby `patch` in that cell."""
        return self._join(shapes, "inner")

    def attach(self, df: DataFrame, name: str, bbox: Column) -> DataFrame:
        """Add the patches that may intersect `bbox` to rows with a cell key; null if there are none."""
        joined = skew_join(
            df, self._sized(self.cells(name)), [*self.by, *CELL_KEY], "left"
        )
        return (
            joined.withColumn("_window", bbox)
            .withColumn(name, filter_by_bbox(name, "_window"))
            .drop("_window")
        )

    def near(self, shapes: DataFrame) -> DataFrame:
        """Return one row per `shape`, `by` group and cell, with the nearby patches as `cover`.

        The other columns of `shapes` must form a unique key, here and in the methods below.
        """
        if self.size_in_bytes > BROADCAST_BYTES:
            return self._near_in_one_shuffle(shapes)
        keys = [*self._keys(shapes), *CELL_KEY]
        pairs = self.pairs(shapes)
        return repartition_and_aggregate(
            pairs,
            keys,
            F.first("shape").alias("shape"),
            collect_list("patch").alias("cover"),
        )

    def intersect(self, shapes: DataFrame) -> DataFrame:
        """Return the shapes that intersect or touch the cover, with the intersection `area`."""
        return (
            self._meeting(self.near(shapes))
            .groupBy(*self._keys(shapes))
            .agg(summed_area("area").alias("area"))
        )

    def fragments(self, shapes: DataFrame) -> DataFrame:
        """Return the intersection `area` and `polygons` for each shape and cell in which it intersects the cover."""
        return self._meeting(self.near(shapes), polygons=Outline("shape", "cover"))

    def clip(self, shapes: DataFrame) -> DataFrame:
        """Like `intersect`, but also return the intersection geometry as `polygons`."""
        aggregated = (
            self.fragments(shapes)
            .groupBy(*self._keys(shapes))
            .agg(summed_area("area").alias("area"), _parts())
        )
        return overlay(aggregated, patches_bbox("parts"), polygons=Outline("parts"))

    def cut(self, shapes: DataFrame) -> DataFrame:
        """Return the shapes that intersect the cover, each with its intersection as an array of patches, `parts`."""
        candidates = self.near(shapes).withColumn("carried", col("shape"))
        fragments = self._meeting(candidates, polygons=Outline("shape", "cover"))
        aggregated = fragments.groupBy(*self._keys(shapes)).agg(
            F.first("carried").alias("carried"), _parts()
        )
        # The few large shapes were clipped to their cells, so join their original geometry back in.
        large_shapes = shapes.where(exceeds_cell_size("shape", self.cell_size)).hint(
            "merge"
        )
        restored = skew_join(
            aggregated, large_shapes, shapes.drop("shape").columns, "left"
        )
        return restored.withColumn("shape", coalesce("shape", "carried")).drop(
            "carried"
        )

    def dissolve(self, **measures: Area | Outline) -> DataFrame:
        """Compute per-cell measures of the cover itself; the measures must refer to the layer `cover`."""
        return overlay(self.cells("cover"), cell_box(self.cell_size), **measures)

    def _join(self, shapes: DataFrame, how: str) -> DataFrame:
        return join_nearby_patches(
            self._in_cells(shapes), self._sized(self.placed), how, self.cell_size
        )

    def _in_cells(self, shapes: DataFrame) -> DataFrame:
        shape_cells = explode_to_cells(
            shapes, "shape", self.cell_size, extent=self.extent
        )
        return (
            self._sifted(shape_cells)
            if self.size_in_bytes > BROADCAST_BYTES
            else shape_cells
        )

    def _near_in_one_shuffle(self, shapes: DataFrame) -> DataFrame:
        """Join shapes to pre-aggregated patch lists, to avoid reshuffling a shape once per nearby patch.

        Where many `by` groups share a cell, their lists are salted into buckets of about
        `PATCHES_PER_CELL` patches, which are joined separately. This bounds the work per shuffled shape.
        """
        shape_cells, patch_lists, join_keys = (
            self._in_cells(shapes),
            self.cells("cover"),
            [*CELL_KEY],
        )
        if self.by:
            bucket_counts = self.placed.groupBy(*CELL_KEY).agg(
                ceil(count("*") / PATCHES_PER_CELL).alias("_shares")
            )
            can_broadcast = self.size_in_bytes // PATCHES_PER_CELL <= BROADCAST_BYTES
            dense_cells = bucket_counts.where("_shares > 1").hint(
                "broadcast" if can_broadcast else "merge"
            )
            shape_cells, patch_lists = (
                skew_join(side, dense_cells, CELL_KEY, "left")
                for side in (shape_cells, patch_lists)
            )
            num_buckets = coalesce("_shares", lit(1))
            shape_cells = shape_cells.withColumn(
                "_share", explode(sequence(lit(0), num_buckets - 1))
            ).drop("_shares")
            patch_lists = patch_lists.withColumn(
                "_share", pmod(xxhash64(*self.by), num_buckets)
            ).drop("_shares")
            join_keys.append("_share")
        joined = skew_join(
            shape_cells, patch_lists.hint("merge"), join_keys
        ).withColumn("_window", shape_box_in_cell(self.cell_size))
        nearby_patches = filter_by_bbox("cover", "_window").alias("cover")
        return joined.select(
            *self._keys(shapes), *CELL_KEY, "shape", nearby_patches
        ).where(size("cover") > 0)

    def _sifted(self, shape_cells: DataFrame) -> DataFrame:
        """Drop most shapes with no nearby patch, using a broadcast bitmap of the subcells that patches may intersect."""
        subcell_size = self.cell_size / _SQUARES

        def boundary_sql(axis: str, index: str, margin: float) -> str:
            return f"cell_{axis} * {self.cell_size}D + ({index}) * {subcell_size}D + {margin}D"

        def axis_mask_sql(axis: str, stride: int) -> str:
            """Build SQL for a bitmask of the subcells that the shape's bounding box spans, with `stride` bits each."""
            indices = (
                f"floor((shape.{corner}{axis} - cell_{axis} * {self.cell_size}D) / {subcell_size}D)"
                for corner in "ab"
            )
            first, last = (
                f"int(least(greatest({index}, 0), {_SQUARES - 1}))" for index in indices
            )
            return f"(shiftleft(1L, {stride} * ({last} + 1)) - shiftleft(1L, {stride} * {first}))"

        subcell_indices = {"x": f"_square % {_SQUARES}", "y": f"_square div {_SQUARES}"}
        bbox = [
            f"{boundary_sql(axis, index, -_SQUARE_MARGIN)} AS {axis}0"
            for axis, index in subcell_indices.items()
        ]
        bbox += [
            f"{boundary_sql(axis, f'{index} + 1', _SQUARE_MARGIN)} AS {axis}1"
            for axis, index in subcell_indices.items()
        ]
        occupied_subcells = (
            self.placed.withColumn("_square", explode(lit(list(range(_SQUARES**2)))))
            .withColumn("_box", expr(f"struct({', '.join(bbox)})"))
            .where(may_intersect("patch", "_box"))
        )
        estimated_count = _SQUARES * self.size_in_bytes // _PATCH_BYTES
        prefilter = Sieve.of(
            occupied_subcells,
            CELL_KEY,
            estimated_count,
            "shiftleft(1L, _square)",
            BROADCAST_BYTES,
        )
        row_start_bits = sum(1 << _SQUARES * row for row in range(_SQUARES))
        return prefilter.passing(
            shape_cells,
            f"({axis_mask_sql('x', 1)} * {row_start_bits}L) & {axis_mask_sql('y', _SQUARES)}",
        )

    def _meeting(self, candidates: DataFrame, **extra_measures: Outline) -> DataFrame:
        measures = {
            "area": Area("shape", "cover"),
            "meets": Meets("shape", "cover"),
            **extra_measures,
        }
        return (
            overlay(candidates, shape_box_in_cell(self.cell_size), **measures)
            .where("meets")
            .drop("meets")
        )

    def _keys(self, shapes: DataFrame) -> list[str]:
        return [*self.by, *(name for name in shapes.columns if name != "shape")]

    def _sized(self, side: DataFrame) -> DataFrame:
        """Hint a broadcast join if the cover is small enough, otherwise a sort-merge join."""
        return side.hint(
            "broadcast" if self.size_in_bytes <= BROADCAST_BYTES else "merge"
        )


def build_cover(
    patches: DataFrame, by: Sequence[str] = (), cell_size: float = CELL_SIZE
) -> Cover:
    """Build the spatial union of a `patch` column of capsules or small regions, separately for each `by` group."""
    return build_cover_from_cells(
        explode_to_cells(patches.select(*by, "patch"), "patch", cell_size, whole=True),
        by,
        cell_size,
    )


def build_cover_from_cells(
    placed: DataFrame, by: Sequence[str] = (), cell_size: float = CELL_SIZE
) -> Cover:
    """Build a cover from patches that already have cell keys.

    Triggers a count job. Cells with more than `PATCHES_PER_CELL` patches are dissolved in salted
    buckets until no such cells remain, so no collected list can grow too large for a task.
    """
    keys = [*by, *CELL_KEY]
    placed = placed.select(*keys, "patch")
    size_exprs = [
        f"{_PATCH_BYTES}L",
        f"{_POINT_BYTES}L * nvl(array_size(flatten(patch.rings)), 0)",
    ]
    size_exprs += [f"nvl(octet_length(string({name})), 0)" for name in by]
    while True:
        cell_stats = placed.groupBy(*keys).agg(
            count("*").alias("crowd"), expr(f"sum({' + '.join(size_exprs)}) AS bytes")
        )
        max_patch_count, size_in_bytes, extent = cell_stats.agg(
            F.max("crowd"), F.sum("bytes"), cell_extent()
        ).first()
        if (max_patch_count or 0) <= PATCHES_PER_CELL:
            return Cover(
                placed, tuple(by), cell_size, size_in_bytes or 0, extent.asDict()
            )
        dense_cells = cell_stats.where(col("crowd") > PATCHES_PER_CELL).drop("bytes")
        placed = materialize(
            _dissolve_dense_cells(placed, dense_cells, keys, cell_size)
        )


def _parts() -> Column:
    """Collect a shape's fragments. Their size depends on its clipped outline, not on the number of roads."""
    return collect_list(when(size("polygons") > 0, region_patch("polygons"))).alias(
        "parts"
    )


def _dissolve_dense_cells(
    placed: DataFrame, dense_cells: DataFrame, keys: list[str], cell_size: float
) -> DataFrame:
    """Salt the patches of dense cells into buckets and replace each bucket with its dissolved outline."""
    salt = pmod(xxhash64("patch"), ceil(col("crowd") / PATCHES_PER_CELL))
    salted = (
        skew_join(placed, dense_cells, keys)
        .select(*keys, "patch", salt.alias("salt"))
        .distinct()
    )
    buckets = repartition_and_aggregate(
        salted, [*keys, "salt"], collect_list("patch").alias("lot")
    )
    outlines = overlay(buckets, cell_box(cell_size), polygons=Outline("lot"))
    dissolved = outlines.where(size("polygons") > 0).select(
        *keys, region_patch("polygons").alias("patch")
    )
    return skew_join(placed, dense_cells, keys, "left_anti").unionByName(dissolved)
