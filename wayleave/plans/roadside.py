"""Spatial joins for shapes on or near road centre lines, computed entirely in Spark SQL."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    when,
)

from wayleave.functions.geometry import edges, segment_distance, steps
from wayleave.functions.patches import capsule_patch
from wayleave.kernels.sweep import NOISE_TOLERANCE
from wayleave.operators.frames import skew_join
from wayleave.operators.grid import cell_extent, join_nearby_patches, explode_to_cells
from wayleave.plans.corridor import find_shape_hits
from wayleave.plans.layers import (
    PARCEL_KEY,
    half_width,
    drop_superseded,
    get_valid_outlines,
    shape,
    usable_roads,
    with_outlines,
)
from wayleave.plans.registers import taking_group_key
from wayleave.session import materialize
from wayleave.sources.registry import Registry

# All in metres.
NEARBY_DISTANCE = 30.0
MIN_CROSSING_LENGTH = 0.1
_DISTANCE_TOLERANCE = 1e-6


def houses_near_roads(
    registry: Registry, max_distance: float = NEARBY_DISTANCE
) -> DataFrame:
    """Find houses in untaken buildings within `max_distance` of a road's edge, with the nearest section."""
    houses = registry.only("house")
    roads = usable_roads(registry.road)
    # Deduplicate identical sections so each is measured once, keeping the count for `roads_near`.
    sections = roads.groupBy("geom", half_width(roads).alias("half_width")).agg(
        F.min("gid").alias("road_gid"), count("*").alias("copies")
    )
    search_buffers = (
        sections.select(
            "road_gid",
            "copies",
            "half_width",
            explode(edges("geom.lines")).alias("edge"),
        )
        .withColumn("patch", capsule_patch("edge", f"half_width + {max_distance}D"))
        .drop("edge")
    )
    # An untaken house neither crosses nor contains a centre line, so measuring to its boundary is sufficient.
    distances = (
        _join_nearby_shapes(houses, search_buffers)
        .withColumn("wall", explode(steps("shape.rings")))
        .groupBy(*PARCEL_KEY, "gid", "road_gid", "copies")
        .agg(
            F.min(segment_distance("wall", "patch") - col("half_width")).alias(
                "road_gap"
            )
        )
        .where(col("road_gap") <= max_distance)
    )
    taken_buildings = find_shape_hits(houses).select(taking_group_key()).distinct()
    distances = materialize(
        skew_join(
            drop_superseded(distances, houses).withColumn("lot", taking_group_key()),
            taken_buildings,
            ["lot"],
            "left_anti",
        )
    )
    min_distances = distances.groupBy("num").agg(
        F.min("road_gap").alias("gap"), F.sum("copies").alias("roads_near")
    )
    return (
        skew_join(distances, min_distances, ["num"])
        .where(col("road_gap") <= col("gap") + _DISTANCE_TOLERANCE)
        .groupBy("num", "gap", "roads_near")
        .agg(F.min("road_gid").alias("road_gid"))
        .select("num", "road_gid", "gap", "roads_near")
    )


def chainage_schedule(registry: Registry) -> DataFrame:
    """Return the first and last chainage and the length of each road's centre line inside each current shape."""
    preceding_segments = (
        Window.partitionBy("road_gid")
        .orderBy("leg")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = (
        usable_roads(registry.road)
        .select(
            col("gid").alias("road_gid"),
            posexplode(edges("geom.lines")).alias("leg", "edge"),
        )
        .withColumns(
            {
                "length": expr("hypot(edge.bx - edge.ax, edge.by - edge.ay)"),
                "patch": capsule_patch("edge", "0"),
            }
        )
        .withColumn(
            "start", coalesce(F.sum("length").over(preceding_segments), lit(0.0))
        )
        .drop("edge")
    )
    road_shape_key = ["road_gid", *PARCEL_KEY, "gid"]
    intersections = _find_border_intersections(
        _join_nearby_shapes(registry, segments),
        [*road_shape_key, "leg", "start", "length"],
    )

    # Even-odd rule: between intersections, the line is inside if the crossing count is odd or it lies on the boundary.
    line_window = Window.partitionBy(*road_shape_key, "leg").orderBy("first", "side")
    running_window = line_window.rowsBetween(Window.unboundedPreceding, 0)
    next_intersection = lead("first").over(line_window)
    interval_end = when(
        F.sum("crossings").over(running_window) % 2 == 1, next_intersection
    ).otherwise(least(F.max("last").over(running_window), next_intersection))
    intervals = intersections.withColumns(
        {"enters": greatest("first", lit(0.0)), "leaves": least(interval_end, "length")}
    ).where(col("enters") <= col("leaves") + NOISE_TOLERANCE)
    chainages = intervals.groupBy(*road_shape_key).agg(
        expr("min(start + enters) AS from_m"),
        expr("max(start + leaves) AS to_m"),
        expr("sum(leaves - enters) AS inside_m"),
    )
    current_chainages = drop_superseded(
        chainages.where(col("inside_m") >= MIN_CROSSING_LENGTH), registry
    )
    return current_chainages.select(
        "road_gid", *PARCEL_KEY, "from_m", "to_m", "inside_m"
    )


def _join_nearby_shapes(registry: Registry, patches: DataFrame) -> DataFrame:
    """Pair each patch with each nearby `shape` once. The grid join uses only bounding boxes; rings are joined back later."""
    patch_cells = materialize(explode_to_cells(patches, "patch", whole=True))
    extent = patch_cells.agg(cell_extent()).first()[0].asDict()
    shape_cells = explode_to_cells(
        get_valid_outlines(registry).select(*PARCEL_KEY, "gid", shape()),
        "shape",
        whole=True,
        extent=extent,
    )
    shape_bboxes = shape_cells.withColumn("shape", col("shape").dropFields("rings"))
    pairs = (
        join_nearby_patches(shape_bboxes, patch_cells.hint("merge"))
        .select(*PARCEL_KEY, "gid", *patches.columns)
        .distinct()
    )
    return with_outlines(pairs, registry, shape())


def _find_border_intersections(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Find where each side of a shape intersects the infinite line through a road edge, in metres along the line.

    `first` and `last` differ only when the side is collinear with the line.
    """
    dx = "(patch.bx - patch.ax)"
    dy = "(patch.by - patch.ay)"

    def signed_offset(endpoint: str) -> Column:
        cross_product = expr(
            f"{dx} * (s.{endpoint}y - patch.ay) - {dy} * (s.{endpoint}x - patch.ax)"
        )
        return (
            when(F.abs(cross_product) > NOISE_TOLERANCE * col("length"), cross_product)
            .otherwise(0.0)
            .alias(f"{endpoint}_off")
        )

    def projected_distance(endpoint: str) -> Column:
        return expr(
            f"({dx} * (s.{endpoint}x - patch.ax) + {dy} * (s.{endpoint}y - patch.ay)) / length AS {endpoint}_at"
        )

    intersection_sql = "a_at + (b_at - a_at) * try_divide(a_off, a_off - b_off)"
    return (
        pairs.select(
            *keys, "patch", posexplode(steps("shape.rings")).alias("side", "s")
        )
        .select(
            *keys,
            "side",
            signed_offset("a"),
            signed_offset("b"),
            projected_distance("a"),
            projected_distance("b"),
        )
        .where("least(a_off, b_off) <= 0 AND greatest(a_off, b_off) >= 0")
        .selectExpr(
            *keys,
            "side",
            f"coalesce({intersection_sql}, least(a_at, b_at)) AS first",
            f"coalesce({intersection_sql}, greatest(a_at, b_at)) AS last",
            "int((a_off > 0) != (b_off > 0)) AS crossings",
        )
    )
