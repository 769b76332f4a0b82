"""Spatial overlays of parcels with the corridor, other parcels, previous versions and a grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    bool_or,
    col,
    count_if,
    desc,
    explode_outer,
    expr,
    first,
    greatest,
    lit,
    size,
    struct,
    when,
)

from wayleave.functions.geometry import whole_area
from wayleave.functions.money import area_money, sum_or_zero
from wayleave.functions.patches import patches_bbox, region_patch, region_bbox
from wayleave.operators.cover import Cover
from wayleave.operators.frames import skew_join, spread, union_by_name
from wayleave.operators.grid import (
    CELL_KEY,
    CELL_SIZE,
    Extent,
    beyond,
    cell_extent,
    exceeds_cell_size,
    find_overlapping_boxes,
    shape_box_in_cell,
    explode_to_cells,
)
from wayleave.operators.ordering import top_n_per_group
from wayleave.operators.overlay import (
    Area,
    Crossings,
    Outline,
    at_most,
    overlay,
    summed_area,
)
from wayleave.plans.corridor import MIN_PIECE_AREA, piece_areas, build_planned_corridor
from wayleave.plans.layers import (
    PARCEL_KEY,
    current_shapes,
    drop_superseded,
    get_valid_outlines,
    find_resurveyed_parcels,
    shape,
)
from wayleave.plans.registers import record_prices
from wayleave.session import materialize
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import KINDS

VALUE_CELL_SIZE = 100.0
# In metres. A shape with a larger span has an outlier vertex and is excluded from the map extent.
_OVERSIZED_SHAPE_THRESHOLD = 100_000.0


def compute_remnants(registry: Registry) -> DataFrame:
    """For each shape intersecting the corridor, summarize its pieces before and after the cut and flag any split."""
    intersecting = drop_superseded(
        build_planned_corridor(registry).cut(
            get_valid_outlines(registry).select(*PARCEL_KEY, "gid", shape())
        ),
        registry,
    )
    polygons = (
        overlay(
            spread(intersecting, "gid"), region_bbox("shape"), before=Outline("shape")
        )
        .select(*PARCEL_KEY, "parts", explode_outer("before").alias("rings"))
        .select(
            *PARCEL_KEY,
            "parts",
            (whole_area("array(rings)") >= MIN_PIECE_AREA).alias("is_piece"),
            when(col("rings").isNotNull(), array(region_patch("array(rings)"))).alias(
                "portion"
            ),
        )
    )
    return (
        overlay(
            polygons,
            patches_bbox("portion"),
            remains=Outline("portion", outside="parts"),
        )
        .withColumn("remains", piece_areas("remains"))
        .groupBy(*PARCEL_KEY)
        .agg(
            count_if("is_piece").cast("int").alias("pieces_before"),
            F.sum(size("remains")).cast("int").alias("pieces_left"),
            F.sum(aggregate("remains", lit(0.0), lambda acc, area: acc + area)).alias(
                "left_area"
            ),
            F.max(array_max("remains")).alias("largest_left"),
            F.min(array_min("remains")).alias("smallest_left"),
            bool_or(size("remains") > 1).alias("severed"),
        )
    )


def self_crossing_shapes(registry: Registry) -> DataFrame:
    """Return self-intersecting current shapes, with their shoelace area and actual enclosed area."""
    shapes = get_valid_outlines(registry).select(*PARCEL_KEY, "gid", "geom", shape())
    self_intersecting = overlay(
        shapes, region_bbox("shape"), crossings=Crossings("shape")
    ).where("crossings > 0")
    current = drop_superseded(self_intersecting, registry).select(
        *PARCEL_KEY, "gid", "crossings", whole_area().alias("whole_area"), shape()
    )
    return overlay(current, region_bbox("shape"), region_area=Area("shape"))


def assign_shapes_to_cells(
    shapes: DataFrame, extent: Extent | None = None
) -> DataFrame:
    """Return one row per shape and grid cell, with its sortable `id`, region `shape` and `box` within the cell.

    If `extent` is given, everything outside it maps to four overflow cells, however distant a vertex is.
    """
    shapes = shapes.select("id", "shape")
    cell_shapes = explode_to_cells(shapes, "shape", extent=extent).withColumn(
        "box", shape_box_in_cell()
    )
    return materialize(
        union_by_name([cell_shapes, beyond(shapes, extent)]) if extent else cell_shapes
    )


def intersect_shape_pairs(placed: DataFrame) -> DataFrame:
    """Return `id_a`, `id_b`, `area` and the intersection `shape` per cell and overlapping pair from `assign_shapes_to_cells`."""
    shape_columns = ("shape_a", "shape_b")
    intersections = overlay(
        find_overlapping_boxes(placed),
        col("common"),
        area=Area(*shape_columns),
        polygons=Outline(*shape_columns),
    )
    return intersections.where("size(polygons) > 0").select(
        *CELL_KEY, "id_a", "id_b", "area", region_patch("polygons").alias("shape")
    )


def shape_overlaps(registry: Registry) -> DataFrame:
    """Return pairs of current shapes overlapping by at least one square metre, with the overlap area inside the corridor."""
    shapes = current_shapes(registry, shape()).withColumn("id", struct(*PARCEL_KEY))
    corridor = build_planned_corridor(registry)
    intersections = intersect_shape_pairs(
        assign_shapes_to_cells(shapes, _extent_without_outliers(registry, corridor))
    )
    with_corridor = corridor.attach(intersections, "corridor", shape_box_in_cell())
    return (
        overlay(
            with_corridor, shape_box_in_cell(), corridor_area=Area("shape", "corridor")
        )
        .groupBy(
            *(
                col(f"id_{side}.{name}").alias(f"{name}_{side}")
                for side in "ab"
                for name in PARCEL_KEY
            )
        )
        .agg(
            summed_area("area").alias("area"),
            summed_area("corridor_area").alias("corridor_area"),
        )
        .where(col("area") >= MIN_PIECE_AREA)
        .withColumn("corridor_area", at_most(col("corridor_area"), col("area")))
    )


def resurvey_differences(registry: Registry) -> DataFrame:
    """Compare each resurveyed parcel's latest two outlines: areas, intersection area and areas inside the corridor."""
    resurveyed = skew_join(
        get_valid_outlines(registry), find_resurveyed_parcels(registry), PARCEL_KEY
    )
    latest_two = top_n_per_group(resurveyed, PARCEL_KEY, [desc("gid")], 2, "age")
    latest_two = materialize(
        latest_two.select(
            *PARCEL_KEY, "age", "gid", whole_area().alias("area"), shape()
        )
    )
    corridor_areas = build_planned_corridor(registry).intersect(
        latest_two.select("kind", "gid", "shape")
    )
    latest_two = latest_two.join(
        corridor_areas.withColumnRenamed("area", "taken"), ["kind", "gid"], "left"
    ).fillna(0.0, "taken")
    pivoted = latest_two.groupBy(*PARCEL_KEY).agg(
        *(
            first(when(col("age") == rank, col(name)), ignorenulls=True).alias(
                f"{version}_{name}"
            )
            for name in ("gid", "area", "taken", "shape")
            for rank, version in ((2, "old"), (1, "new"))
        )
    )
    return overlay(
        pivoted, region_bbox("new_shape"), common_area=Area("old_shape", "new_shape")
    ).select(
        *PARCEL_KEY,
        "old_gid",
        "new_gid",
        "old_area",
        "new_area",
        "common_area",
        "old_taken",
        "new_taken",
    )


def land_value_grid(registry: Registry) -> DataFrame:
    """Compute the area of each kind and the total value at list prices per 100 metre grid cell."""
    rate = area_money(col("kind"), lit(1.0), col("floors"), col("price"))
    rates = record_prices(registry).select(
        *PARCEL_KEY, greatest(rate, lit(0.0)).alias("rate")
    )
    shapes = current_shapes(registry, shape()).join(rates, PARCEL_KEY, "left")
    cell_shapes = explode_to_cells(
        shapes.select("kind", "rate", "shape"), "shape", VALUE_CELL_SIZE
    )
    area_aggregates = [
        summed_area(when(col("kind") == kind, col("area"))).alias(f"{kind}_area")
        for kind in KINDS
    ]
    return (
        overlay(cell_shapes, shape_box_in_cell(VALUE_CELL_SIZE), area=Area("shape"))
        .groupBy(*CELL_KEY)
        .agg(
            *area_aggregates, sum_or_zero(col("area") * col("rate")).alias("land_value")
        )
        .where(expr("field_area + pond_area + house_area") >= MIN_PIECE_AREA)
    )


def _extent_without_outliers(registry: Registry, corridor: Cover) -> Extent | None:
    """Return the cell extent of the corridor and all non-oversized shapes, or None if no shape is oversized."""
    corner_cells_sql = ", ".join(
        f"floor(shape.{corner}{axis} / {CELL_SIZE}D)"
        for corner in "ab"
        for axis in "xy"
    )
    shapes = (
        get_valid_outlines(registry)
        .select(shape())
        .withColumn("vast", exceeds_cell_size("shape", _OVERSIZED_SHAPE_THRESHOLD))
    )
    cells = shapes.selectExpr(
        "vast", f"stack(2, {corner_cells_sql}) AS (cell_x, cell_y)"
    )
    cells = cells.unionByName(corridor.placed.selectExpr("false AS vast", *CELL_KEY))
    cells = cells.withColumns(
        {name: when(~col("vast"), col(name)) for name in CELL_KEY}
    )
    has_oversized, extent = cells.agg(bool_or("vast"), cell_extent()).first()
    return extent.asDict() if has_oversized else None
