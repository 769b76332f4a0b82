"""Square grid index that turns spatial joins into equi-joins."""

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wayleave.functions.patches import (
    TOLERANCE,
    bbox_intersection,
    may_intersect,
    region_bbox,
)
from wayleave.operators.frames import skew_join, spread

CELL_KEY = ("cell_x", "cell_y")
# In metres. A few times the size of a typical parcel, so most parcels fall into one or two cells.
CELL_SIZE = 250.0
ROWS_PER_BLOCK = 1000
_MAX_NARROW_PATCH_COLUMNS = 8

# Inclusive range of cell indices along each axis.
Extent = dict[str, tuple[int, int]]


def explode_to_cells(
    df: DataFrame,
    patch: str,
    size: float = CELL_SIZE,
    whole: bool = False,
    extent: Extent | None = None,
) -> DataFrame:
    """Explode each row into one row per cell that its patch may intersect, including cell boundaries.

    Long patches are processed one grid column at a time, so the cell count for a diagonal road or a
    spike scales with its length rather than its bounding box. Unless `whole` is set, a large region
    is trimmed to the vertices relevant to each cell, and the result is only valid within that cell.
    For a join, pass the other side's `extent` to prune cells that cannot match, even with outlier vertices.
    """

    def explode_axis(placed: DataFrame, axis: str, coordinates: str) -> DataFrame:
        placed = placed.withColumn(
            f"cell_{axis}",
            _explode_cell_range(patch, coordinates, size, extent and extent[axis]),
        )
        return (
            placed
            if whole
            else placed.withColumn(patch, _trim_to_cell(patch, axis, size))
        )

    x_cells_df = explode_axis(df, "x", f"array({patch}.ax, {patch}.bx)")
    return explode_axis(
        x_cells_df.withColumn("_heights", _y_bounds_in_column(patch, size)),
        "y",
        "_heights",
    ).drop("_heights")


def beyond(shapes: DataFrame, extent: Extent, size: float = CELL_SIZE) -> DataFrame:
    """Return one row per side on which a region `shape` exceeds the extent, with its `box` clipped to that side.

    Each side is treated as a single unbounded cell and uses the index of a cell adjacent to the extent.
    """
    (west, east), (south, north) = extent["x"], extent["y"]
    x0 = west * size
    y0 = south * size
    x1 = (east + 1) * size
    y1 = (north + 1) * size

    def build_outer_cell(cell: tuple[int, int], corners: tuple[float, ...]) -> Column:
        bounds = struct(
            *(
                lit(value).alias(name)
                for name, value in zip(("x0", "y0", "x1", "y1"), corners)
            )
        )
        key_cols = (
            lit(value).cast("long").alias(name) for name, value in zip(CELL_KEY, cell)
        )
        return struct(
            *key_cols, bbox_intersection(region_bbox("shape"), bounds).alias("box")
        )

    outer_cells = array(
        build_outer_cell((west - 1, south), (-inf, -inf, x0, inf)),
        build_outer_cell((east + 1, south), (x1, -inf, inf, inf)),
        build_outer_cell((west, south - 1), (x0, -inf, x1, y0)),
        build_outer_cell((west, north + 1), (x0, y1, x1, inf)),
    )
    return shapes.select("*", inline(outer_cells)).where(
        "box.x0 < box.x1 AND box.y0 < box.y1"
    )


def cell_extent() -> Column:
    """Aggregate cells into a struct whose dict form is their `Extent`. Empty input gives an empty extent."""
    axis_ranges = (
        f"array(nvl(min(cell_{axis}), 1), nvl(max(cell_{axis}), 0)) AS {axis}"
        for axis in "xy"
    )
    return expr(f"struct({', '.join(axis_ranges)})")


def exceeds_cell_size(region: str, size: float = CELL_SIZE) -> Column:
    """Check whether a region is wider or taller than a cell."""
    return expr(
        f"greatest({region}.bx - {region}.ax, {region}.by - {region}.ay) > {size}D"
    )


def cell_box(size: float = CELL_SIZE) -> Column:
    """Return the bounding box of a row's cell."""
    return expr(f"""named_struct(
        'x0', cell_x * {size}D, 'y0', cell_y * {size}D,
        'x1', (cell_x + 1) * {size}D, 'y1', (cell_y + 1) * {size}D)""")


def shape_box_in_cell(size: float = CELL_SIZE) -> Column:
    """Return the bounding box of a row's `shape`, clipped to its cell."""
    return expr(
        f"""named_struct(
        'x0', greatest(shape.ax, cell_x * {size}D), 'y0', greatest(shape.ay, cell_y * {size}D),
        'x1', least(shape.bx, (cell_x + 1) * {size}D), 'y1', least(shape.by, (cell_y + 1) * {size}D))"""
    )


def join_nearby_patches(
    shapes: DataFrame, placed: DataFrame, how: str = "inner", size: float = CELL_SIZE
) -> DataFrame:
    """Join each region `shape` to every `patch` that may intersect it in its cell. Both inputs need cell keys."""
    shapes = shapes.withColumn("_window", shape_box_in_cell(size))
    placed = placed.withColumnsRenamed({"cell_x": "_x", "cell_y": "_y"})
    join_condition = expr("cell_x = _x AND cell_y = _y") & may_intersect(
        "patch", "_window"
    )
    return shapes.join(placed, join_condition, how).drop("_window", "_x", "_y")


def find_overlapping_boxes(placed: DataFrame) -> DataFrame:
    """Return pairs of rows in the same cell whose boxes overlap with positive area.

    Input rows need a cell key, a sortable `id` and a `box`. Output columns are suffixed with `_a`
    (the smaller id) and `_b`, and `common` holds the intersection of the boxes. Skewed cells are
    salted into blocks, and each pair of blocks is compared separately. Scans `placed` more than once.
    """
    skewed_cells = (
        placed.groupBy(*CELL_KEY)
        .agg(ceil(count("*") / ROWS_PER_BLOCK).alias("_blocks"))
        .where("_blocks > 1")
    )
    num_blocks = coalesce("_blocks", lit(1))
    with_block_counts = skew_join(placed, skewed_cells, CELL_KEY, "left")

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return with_block_counts.select(
            *CELL_KEY,
            *(
                col(name).alias(f"{name}_{suffix}")
                for name in placed.columns
                if name not in CELL_KEY
            ),
            pmod(xxhash64("id"), num_blocks).alias(f"_block_{suffix}"),
            explode(sequence(lit(0), num_blocks - 1)).alias(f"_block_{other_suffix}"),
        )

    join_keys = [*CELL_KEY, "_block_a", "_block_b"]
    return (
        spread(build_join_side("a", "b"), *join_keys)
        .join(spread(build_join_side("b", "a"), *join_keys).hint("merge"), join_keys)
        .withColumn("common", bbox_intersection(col("box_a"), col("box_b")))
        .where("common.x0 < common.x1 AND common.y0 < common.y1 AND id_a < id_b")
        .drop("_block_a", "_block_b", "box_a", "box_b")
    )


def _explode_cell_range(
    patch: str, coordinates: str, size: float, span: tuple[int, int] | None
) -> Column:
    """Generate one row per cell between the min and max coordinates, padded by the patch's radius."""
    low = f"array_min({coordinates}) - {patch}.r - {TOLERANCE}"
    high = f"array_max({coordinates}) + {patch}.r + {TOLERANCE}"
    first = f"floor(({low}) / {size}D)"
    last = f"floor(({high}) / {size}D)"
    if span is None:
        return expr(f"explode(sequence({first}, {last}))")
    first = f"greatest({first}, {span[0]})"
    last = f"least({last}, {span[1]})"
    return expr(f"explode(if({first} <= {last}, sequence({first}, {last}), array()))")


def _y_bounds_in_column(patch: str, size: float) -> Column:
    """Return y values that bound the patch's line or rings within the row's grid column."""
    padding = f"({patch}.r + {TOLERANCE})"
    left = f"(cell_x * {size}D - {padding})"
    right = f"((cell_x + 1) * {size}D + {padding})"

    def edge_bounds_sql(ax: str, ay: str, bx: str, by: str) -> str:
        def interpolate_y(x: str) -> str:
            return f"{ay} + ({by} - {ay}) * least(1D, greatest(0D, try_divide({x} - {ax}, {bx} - {ax})))"

        return f"""CASE WHEN greatest({ax}, {bx}) < {left} OR least({ax}, {bx}) > {right} THEN array()
                        WHEN {ax} = {bx} THEN array({ay}, {by})
                        ELSE array({interpolate_y(left)}, {interpolate_y(right)}) END"""

    ring_edge_bounds = edge_bounds_sql(
        "ring[i - 1].x", "ring[i - 1].y", "ring[i].x", "ring[i].y"
    )
    return expr(f"""
        CASE WHEN {patch}.rings IS NULL THEN {edge_bounds_sql(*(f"{patch}.{coord}" for coord in ("ax", "ay", "bx", "by")))}
             WHEN {patch}.bx - {patch}.ax <= {_MAX_NARROW_PATCH_COLUMNS * size}D THEN array({patch}.ay, {patch}.by)
             ELSE flatten(transform({patch}.rings, ring ->
                      flatten(transform(sequence(1, size(ring) - 1), i -> {ring_edge_bounds}))))
        END""")


def _trim_to_cell(patch: str, axis: str, size: float) -> Column:
    """Simplify a large region by reducing each run of vertices outside one side of the cell to its endpoints."""
    padding = f"({patch}.r + {TOLERANCE})"
    low = f"cell_{axis} * {size}D - {padding}"
    high = f"(cell_{axis} + 1) * {size}D + {padding}"
    adjacent_coords = f"ring[i - 1].{axis}, p.{axis}, ring[i + 1].{axis}"
    keep_vertex = f"if(i = 0 OR i = size(ring) - 1, true, greatest({adjacent_coords}) >= {low} AND least({adjacent_coords}) <= {high})"
    trimmed_rings_sql = f"filter(transform({patch}.rings, ring -> filter(ring, (p, i) -> {keep_vertex})), ring -> size(ring) > 2)"
    rings = when(exceeds_cell_size(patch, size), expr(trimmed_rings_sql)).otherwise(
        col(f"{patch}.rings")
    )
    return col(patch).withField("rings", rings)
