"""Repair the parcel layers to produce valid, non-overlapping outlines.

The steps, with the labels recorded in `repairs`:

1. `dropped_points`, `dropped_ring`, `closed_ring`: drop invalid points and rings, and close open rings.
   Dropping a polygon's outer ring also drops its holes;
2. `removed_spike`: remove vertices where a boundary doubles back on itself;
3. `snapped`: snap vertices to a vertex within a few centimetres that more shapes share, and
   `snapped_edge`: insert another shape's vertex into any edge that passes within the same distance;
4. `uncrossed`: rebuild self-intersecting outlines from the region they enclose;
5. `yielded_overlap`: assign overlaps by precedence: house, then pond, then the row loaded first.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    inline,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wayleave.functions.geometry import SRID, edges, multipolygon, outline_defect
from wayleave.functions.patches import (
    TOLERANCE,
    bbox_intersection,
    capsule_patch,
    patches_bbox,
    region_patch,
    region_bbox,
)
from wayleave.kernels.corners import find_vertices_near_edges
from wayleave.operators.cover import build_cover_from_cells
from wayleave.operators.frames import (
    skew_join,
    spread,
    repartition_and_aggregate,
    union_by_name,
)
from wayleave.operators.grid import (
    CELL_KEY,
    CELL_SIZE,
    shape_box_in_cell,
    explode_to_cells,
)
from wayleave.operators.ordering import SlicedWindow, latest_per_group, row_number
from wayleave.operators.overlay import Area, Crossings, Outline, overlay
from wayleave.operators.sieve import Sieve
from wayleave.plans.layers import PARCEL_KEY, current_shapes
from wayleave.session import checkpoint_dataframe
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import MULTIPOLYGON_DDL

SNAP_DISTANCE = 0.05
SPIKE_DEGREES = 1.0
# Above this count, a cell's shapes are overlaid with unions of the preceding shapes instead of pairwise.
SHAPES_PAIRED_PER_CELL = 512
_SEARCH_CELL_SIZE = 20 * SNAP_DISTANCE
_EDGE_CELL_SIZE = 25.0
# An edge up to twice the snap distance from a vertex can come into range once its endpoints are snapped.
_SNAP_SEARCH_DISTANCE = 2.01 * SNAP_DISTANCE
# Above this many candidate vertices, checking all of a shape's edges is faster than looking each one up.
_SMALL_CORNER_COUNT = 64
_KIND_PRECEDENCE = ("house", "pond", "field")


def repair_layers(registry: Registry) -> DataFrame:
    """Return one row per parcel with the source `gid`, its `repairs`, the repaired `area` and `geom`, and `refusal`.

    Uses the latest row that loses no points or rings, falling back to the latest repairable row.
    A shape entirely removed by overlap resolution keeps its row, with no polygons. If all of a parcel's rows
    use another coordinate system or lack an outer ring with three valid points, it gets no polygons, a
    null area and its latest row's defect in `refusal`. Rows without a parcel number are ignored.
    """
    rank = struct(
        array_position(lit(list(_KIND_PRECEDENCE)), col("kind")).alias("precedence"),
        "gid",
    )
    shapes = checkpoint_dataframe(
        _remove_spikes(_salvage_outlines(registry.layers))
    ).withColumn("id", rank)
    repairable_keys = shapes.select(*PARCEL_KEY)
    shapes = (
        _snap_shared_borders(shapes)
        .withColumn("shape", region_patch("polygons"))
        .drop("polygons")
    )

    # Deduplicate identical outlines: only the first is overlaid with its neighbours; the rest lose their entire area.
    duplicates = checkpoint_dataframe(_find_duplicate_shapes(shapes))
    duplicate_filter = Sieve.of(duplicates, ["id"])
    deduplicated = union_by_name(
        [
            duplicate_filter.others(shapes),
            duplicate_filter.passing(shapes).join(duplicates, "id", "left_anti"),
        ]
    )
    overlaps = checkpoint_dataframe(
        union_by_name([duplicates, _find_overlaps_to_remove(deduplicated)])
    )
    overlap_filter = Sieve.of(overlaps, ["id"])
    with_overlaps = (
        union_by_name(
            [
                overlap_filter.others(shapes),
                spread(overlap_filter.passing(shapes), "id").join(
                    overlaps.hint("merge"), "id", "left"
                ),
            ]
        )
        .withColumn("lost", when(col("is_copy"), array("shape")).otherwise(col("lost")))
        .withColumn("yields", isnotnull("lost"))
    )
    measures = {
        "area": Area("shape", outside="lost"),
        "polygons": Outline("shape", outside="lost"),
    }
    repaired = overlay(
        with_overlaps, region_bbox("shape"), crossings=Crossings("shape"), **measures
    ).select(
        *PARCEL_KEY,
        "gid",
        _append_repairs(
            uncrossed=col("crossings") > 0, yielded_overlap=col("yields")
        ).alias("repairs"),
        "area",
        multipolygon("polygons").alias("geom"),
    )
    rejection_reason = coalesce(outline_defect(), lit("no_area")).alias("refusal")
    parcel_rows = registry.layers.where("num IS NOT NULL").select(
        *PARCEL_KEY, "gid", rejection_reason
    )
    rejected = latest_per_group(
        parcel_rows.join(repairable_keys.hint("merge"), PARCEL_KEY, "left_anti"),
        PARCEL_KEY,
        ["gid"],
    )
    return union_by_name(
        [
            repaired,
            rejected.withColumns(
                {
                    "repairs": array(),
                    "geom": multipolygon("array()").cast(MULTIPOLYGON_DDL),
                }
            ),
        ]
    )


def repair_tracings(registry: Registry, tracings: DataFrame) -> DataFrame:
    """Run `repair_layers` on only the traced field outlines and compare each with the field's current shape.

    Adds `surveyed_area` and `agreement`, the intersection over union (IoU) of the two outlines.
    A low IoU suggests a wrong parcel number or a moved boundary. `agreement` is null for a rejected
    tracing, and both columns are null for a parcel with no current shape.
    """
    fields = registry.only("field")
    repaired = repair_layers(fields.with_tables(field_geom=tracings)).drop("kind")
    surveyed = current_shapes(
        fields, array(region_patch("geom.polygons")).alias("surveyed")
    ).select("num", "surveyed")
    traced = when(size("geom.polygons") > 0, array(region_patch("geom.polygons")))
    joined = repaired.join(surveyed.hint("merge"), "num", "left")
    joined = joined.withColumns(
        {"traced": traced, "is_surveyed": isnotnull("surveyed")}
    )
    with_areas = overlay(
        joined,
        patches_bbox("surveyed"),
        whole=Area("surveyed"),
        both=Area("surveyed", "traced"),
    )
    return (
        with_areas.withColumn("surveyed_area", expr("if(is_surveyed, whole, NULL)"))
        .withColumn("agreement", expr("try_divide(both, area + surveyed_area - both)"))
        .select(*repaired.columns, "surveyed_area", "agreement")
    )


def _salvage_outlines(layers: DataFrame) -> DataFrame:
    """Drop invalid and repeated points, then select the best row per parcel that still has a ring. Rings are left open."""
    finite_polygons = _transform_rings(
        "geom.polygons", "filter(r, p -> p.x * 0D + p.y * 0D = 0D)"
    ).alias("polygons")
    input_ring_count = expr("size(flatten(array_compact(geom.polygons))) AS rings")
    has_open_ring = expr("exists(flatten(polygons), r -> r[0] != r[size(r) - 1])")
    cleaned = (
        layers.where(f"num IS NOT NULL AND geom.srid = {SRID}")
        .select(
            *PARCEL_KEY,
            "gid",
            outline_defect().alias("defect"),
            finite_polygons,
            input_ring_count,
            array().alias("repairs"),
        )
        .withColumn(
            "repairs",
            _append_repairs(
                dropped_points=col("defect").isin("bad_point", "empty"),
                closed_ring=has_open_ring,
            ),
        )
        .withColumn("polygons", _remove_repeated_points())
        .withColumn(
            "repairs",
            _append_repairs(dropped_ring=size(flatten("polygons")) < col("rings")),
        )
        .withColumn(
            "is_whole",
            expr("defect IS NULL OR size(array_remove(repairs, 'closed_ring')) = 0"),
        )
    )
    return latest_per_group(
        cleaned.where("size(polygons) > 0"), PARCEL_KEY, ["is_whole", "gid"]
    ).drop("defect", "rings", "is_whole")


def _remove_spikes(shapes: DataFrame) -> DataFrame:
    """Remove spike vertices and close the rings. A shape consisting only of spikes keeps its vertices."""
    prev_vertex = "r[pmod(i - 1, size(r))]"
    next_vertex = "r[(i + 1) % size(r)]"
    angle_sql = f"atan2({prev_vertex}.y - p.y, {prev_vertex}.x - p.x) - atan2({next_vertex}.y - p.y, {next_vertex}.x - p.x)"
    despiked_polygons = _transform_rings(
        "polygons",
        f"filter(r, (p, i) -> cos({angle_sql}) < {math.cos(math.radians(SPIKE_DEGREES))}D)",
    )
    return (
        shapes.withColumn("blunt", despiked_polygons)
        .withColumn("blunt", expr("if(size(blunt) > 0, blunt, polygons)"))
        .withColumn(
            "repairs", _append_repairs(removed_spike=col("blunt") != col("polygons"))
        )
        .withColumn("polygons", _transform_rings("blunt", "concat(r, array(r[0]))"))
        .drop("blunt")
    )


def _snap_shared_borders(shapes: DataFrame) -> DataFrame:
    """Snap vertices and edges. Only those that nearly touch others are shuffled as individual rows."""
    candidates = checkpoint_dataframe(_find_snap_candidates(shapes))
    candidate_filter = Sieve.of(candidates, PARCEL_KEY)
    shapes_to_snap = checkpoint_dataframe(
        candidate_filter.passing(shapes).join(
            candidates.hint("merge"), PARCEL_KEY, "left"
        )
    )
    return union_by_name(
        [
            candidate_filter.others(shapes),
            checkpoint_dataframe(
                _insert_corners_into_edges(
                    checkpoint_dataframe(_snap_corners(shapes_to_snap))
                ).drop("close")
            ),
        ]
    )


def _find_snap_candidates(shapes: DataFrame) -> DataFrame:
    """Collect each shape's snap candidates in `close`: vertices that may be snapped, or whose outgoing edge may be.

    Dense cells are too large to search as a single group, so all vertices of their shapes count as candidates.
    """

    def find_candidates(batches):
        return (
            find_vertices_near_edges(batch, CELL_SIZE, _SNAP_SEARCH_DISTANCE)
            for batch in batches
        )

    buffered = shapes.select(
        *PARCEL_KEY,
        region_patch("polygons")
        .withField("r", lit(_SNAP_SEARCH_DISTANCE))
        .alias("shape"),
    )
    sparse_df, dense_dfs = _split_dense_cells(
        explode_to_cells(buffered, "shape").select(
            *PARCEL_KEY, *CELL_KEY, "shape.rings"
        )
    )
    cells = repartition_and_aggregate(
        sparse_df,
        ["kind", *CELL_KEY],
        collect_list(struct("num", "rings")).alias("members"),
    )
    sparse_candidates = cells.mapInArrow(
        find_candidates, "kind string, num string, x double, y double"
    )
    vertices = union_by_name(
        [
            sparse_candidates,
            *(
                dense_df.select(*PARCEL_KEY, inline(flatten("rings")))
                for dense_df in dense_dfs
            ),
        ]
    )
    return vertices.groupBy(*PARCEL_KEY).agg(
        collect_set(struct("x", "y")).alias("close")
    )


def _split_dense_cells(placed: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return rows in cells of at most `SHAPES_PAIRED_PER_CELL` shapes, and any other rows with their cell's count in `crowd`."""
    cell_counts = placed.groupBy(*CELL_KEY).agg(count("*").alias("crowd"))
    dense_cells = checkpoint_dataframe(
        cell_counts.where(col("crowd") > SHAPES_PAIRED_PER_CELL)
    )
    if not (dense_cell_count := dense_cells.count()):
        return placed, []
    dense_filter = Sieve.of(dense_cells, CELL_KEY, dense_cell_count)
    candidates = dense_filter.passing(placed)
    sparse_df = union_by_name(
        [
            dense_filter.others(placed),
            skew_join(candidates, dense_cells, CELL_KEY, "left_anti"),
        ]
    )
    return sparse_df, [skew_join(candidates, dense_cells, CELL_KEY)]


def _snap_corners(shapes: DataFrame) -> DataFrame:
    """Snap each vertex in `close` to the most frequent point in the same layer within the snap distance."""
    vertices = shapes.select("id", "kind", inline(array_distinct("close")))
    points = checkpoint_dataframe(
        vertices.groupBy("kind", "x", "y").agg((-count("*")).alias("rarity"))
    )
    # Keep one anchor per SNAP_DISTANCE-sized cell to bound the number of comparisons regardless of point density.
    anchors = points.groupBy(
        "kind", *(floor(col(axis) / SNAP_DISTANCE) for axis in "xy")
    ).agg(F.min(struct("rarity", struct("x", "y").alias("to"))).alias("anchor"))
    anchors = anchors.select("kind", "anchor")
    for axis in "xy":
        cell_bounds = (
            floor((col(f"anchor.to.{axis}") + sign * SNAP_DISTANCE) / _SEARCH_CELL_SIZE)
            for sign in (-1, 1)
        )
        anchors = anchors.withColumn(f"cell_{axis}", explode(sequence(*cell_bounds)))
        points = points.withColumn(f"cell_{axis}", floor(col(axis) / _SEARCH_CELL_SIZE))
    snap_targets = (
        points.join(anchors.hint("merge"), ["kind", *CELL_KEY])
        .where(f"hypot(x - anchor.to.x, y - anchor.to.y) <= {SNAP_DISTANCE}D")
        .where("anchor < struct(rarity, struct(x, y) AS to)")
        .groupBy("kind", "x", "y")
        .agg(F.min("anchor")["to"].alias("to"))
    )
    targets_by_shape = (
        skew_join(vertices, snap_targets, ["kind", "x", "y"])
        .groupBy("id")
        .agg(collect_list(struct("x", "y", "to")).alias("moves"))
    )
    snap_vertex_sql = (
        "p -> nvl(get(filter(moves, m -> m.x = p.x AND m.y = p.y), 0).to, p)"
    )
    snapped_polygons = _transform_rings("polygons", f"transform(r, {snap_vertex_sql})")
    has_snap_targets = isnotnull("moves")
    return (
        shapes.join(targets_by_shape, "id", "left")
        .withColumn(
            "polygons",
            when(has_snap_targets, snapped_polygons).otherwise(col("polygons")),
        )
        .withColumn("close", expr(f"transform(close, {snap_vertex_sql})"))
        .withColumn("repairs", _append_repairs(snapped=has_snap_targets))
        .drop("moves")
    )


def _insert_corners_into_edges(shapes: DataFrame) -> DataFrame:
    """Insert nearby vertices of other shapes into each edge, so that both boundaries share them exactly."""

    def is_snap_candidate(edge: Column) -> Column:
        start = struct(edge.ax.alias("x"), edge.ay.alias("y"))
        return (size("close") > _SMALL_CORNER_COUNT) | array_contains("close", start)

    candidate_edges = shapes.select(
        "id",
        "kind",
        explode(F.filter(edges("flatten(polygons)"), is_snap_candidate)).alias("edge"),
    )
    distinct_edges = checkpoint_dataframe(
        candidate_edges.groupBy("kind", "edge").agg(F.min("id").alias("owner"))
    )
    vertices = distinct_edges.groupBy(
        "kind", expr("struct(edge.ax AS x, edge.ay AS y) AS corner")
    ).agg(F.min("owner").alias("corner_owner"))
    vertices = vertices.withColumns(
        {f"cell_{axis}": floor(col("corner")[axis] / _EDGE_CELL_SIZE) for axis in "xy"}
    )
    buffered_edges = distinct_edges.withColumn(
        "patch", capsule_patch("edge", f"{SNAP_DISTANCE}D")
    )
    dx = "(edge.bx - edge.ax)"
    dy = "(edge.by - edge.ay)"
    px = "(corner.x - edge.ax)"
    py = "(corner.y - edge.ay)"
    insertions = (
        explode_to_cells(buffered_edges, "patch", _EDGE_CELL_SIZE, whole=True)
        .join(vertices.hint("merge"), ["kind", *CELL_KEY])
        .withColumn(
            "along",
            expr(f"try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})"),
        )
        .withColumn("gap", expr(f"abs({px} * {dy} - {py} * {dx}) / hypot({dx}, {dy})"))
        .where(
            f"owner != corner_owner AND along > 0 AND along < 1 AND gap > {TOLERANCE}D AND gap <= {SNAP_DISTANCE}D"
        )
        .groupBy("kind", "edge")
        .agg(
            sort_array(collect_list(struct("along", "corner")))["corner"].alias(
                "corners"
            )
        )
    )
    insertions_by_shape = (
        skew_join(candidate_edges, insertions.hint("merge"), ["kind", "edge"])
        .groupBy("id")
        .agg(collect_list(struct("edge.*", "corners")).alias("stops"))
    )
    matches_edge_sql = "s -> s.ax = p.x AND s.ay = p.y AND s.bx = get(r, i + 1).x AND s.by = get(r, i + 1).y"
    edge_vertices_sql = f"concat(array(p), nvl(get(filter(stops, {matches_edge_sql}), 0).corners, array()))"
    snapped_polygons = _transform_rings(
        "polygons", f"flatten(transform(r, (p, i) -> {edge_vertices_sql}))"
    )
    return (
        shapes.join(insertions_by_shape.hint("merge"), "id", "left")
        .withColumn(
            "polygons",
            when(isnotnull("stops"), snapped_polygons).otherwise(col("polygons")),
        )
        .withColumn("repairs", _append_repairs(snapped_edge=isnotnull("stops")))
        .drop("stops")
    )


def _find_duplicate_shapes(shapes: DataFrame) -> DataFrame:
    """Return `id` and `is_copy` for shapes whose points exactly match those of a shape with a lower id."""
    hashed = shapes.select("id", "shape", xxhash64("shape").alias("digest"))
    duplicate_hashes = checkpoint_dataframe(
        hashed.groupBy("digest").count().where("count > 1")
    )
    hashed = checkpoint_dataframe(
        Sieve.of(duplicate_hashes, ["digest"]).passing(hashed)
    )
    min_ids = hashed.groupBy("digest").agg(F.min("id").alias("id")).drop("digest")
    originals = hashed.join(min_ids, "id").selectExpr(
        "digest", "id AS original", "shape AS original_shape"
    )
    duplicates = skew_join(hashed, originals, ["digest"]).where(
        "if(id = original, false, shape = original_shape)"
    )
    return duplicates.selectExpr("id", "true AS is_copy")


def _find_overlaps_to_remove(shapes: DataFrame) -> DataFrame:
    """For each `id`, collect its overlaps with lower-id shapes in `lost`, as one patch per cell."""
    sparse_df, dense_dfs = _split_dense_cells(
        explode_to_cells(shapes.select("id", "shape"), "shape")
    )
    dense_overlaps = (
        _find_overlaps_in_dense_cells(dense_df.withColumn("box", shape_box_in_cell()))
        for dense_df in dense_dfs
    )
    overlaps = checkpoint_dataframe(
        union_by_name([_find_overlaps_pairwise(sparse_df), *dense_overlaps])
    )
    dissolved = (
        build_cover_from_cells(overlaps, ["id"])
        .dissolve(polygons=Outline("cover"))
        .where("size(polygons) > 0")
    )
    return dissolved.groupBy("id").agg(
        collect_list(region_patch("polygons")).alias("lost")
    )


def _find_overlaps_pairwise(placed: DataFrame) -> DataFrame:
    """For each `id` and cell, return one patch per overlapping lower-id shape. Pairing takes a single shuffle."""
    common_bbox = bbox_intersection(region_bbox("earlier.shape"), shape_box_in_cell())
    pairs = (
        repartition_and_aggregate(
            placed, CELL_KEY, collect_list(struct("id", "shape")).alias("members")
        )
        .select(*CELL_KEY, "members", inline("members"))
        .select(*CELL_KEY, "id", "shape", explode("members").alias("earlier"))
        .withColumn("common", common_bbox)
        .where("common.x0 < common.x1 AND common.y0 < common.y1 AND earlier.id < id")
        .selectExpr("id", *CELL_KEY, "shape", "earlier.shape AS earlier", "common")
    )
    intersections = overlay(pairs, col("common"), polygons=Outline("earlier", "shape"))
    return intersections.where("size(polygons) > 0").select(
        "id", *CELL_KEY, region_patch("polygons").alias("patch")
    )


def _find_overlaps_in_dense_cells(placed: DataFrame) -> DataFrame:
    """For each `id` and cell, return the patches covered by lower-id shapes, using O(n log n) overlays where n is `crowd`.

    Shapes are ranked within each cell and the rank range is recursively bisected. Each shape in an upper half is
    intersected with the union of the lower half. Together, those lower halves contain exactly the preceding shapes.
    """
    window = SlicedWindow(list(CELL_KEY), ["id"])
    range_keys = ["level", "range"]
    halves = (
        window.apply(window.slice(placed), place=row_number())
        .withColumn("level", expr("explode(sequence(0, length(bin(crowd - 1)) - 1))"))
        .selectExpr(
            "*",
            "shiftright(place - 1, level + 1) AS range",
            "bit_get(place - 1, level) = 1 AS is_later",
        )
    )
    lower_half_unions = (
        build_cover_from_cells(
            halves.where("NOT is_later").withColumnRenamed("shape", "patch"), range_keys
        )
        .dissolve(polygons=Outline("cover"))
        .where("size(polygons) > 0")
        .select(*range_keys, *CELL_KEY, region_patch("polygons").alias("earlier"))
    )
    joined = skew_join(
        halves.where("is_later"),
        lower_half_unions.hint("merge"),
        [*range_keys, *CELL_KEY],
    )
    intersections = overlay(
        spread(joined, "id", "level"), col("box"), polygons=Outline("shape", "earlier")
    )
    return intersections.where("size(polygons) > 0").select(
        "id", *CELL_KEY, region_patch("polygons").alias("patch")
    )


def _remove_repeated_points() -> Column:
    return _transform_rings(
        "polygons", "filter(r, (p, i) -> p != r[(i + 1) % size(r)])"
    )


def _transform_rings(polygons: str, ring_sql: str) -> Column:
    """Apply `ring_sql` to each ring `r`. Drop rings with fewer than three points and polygons that lose their outer ring."""
    transformed_sql = (
        f"transform({polygons}, rings -> transform(rings, r -> {ring_sql}))"
    )
    filtered_sql = f"filter({transformed_sql}, rings -> size(get(rings, 0)) >= 3)"
    return expr(f"transform({filtered_sql}, rings -> filter(rings, r -> size(r) >= 3))")


def _append_repairs(**conditions: Column) -> Column:
    """Append the name of each repair whose condition is true to the `repairs` array."""
    return concat(
        "repairs",
        array_compact(
            array(*(when(condition, name) for name, condition in conditions.items()))
        ),
    )
