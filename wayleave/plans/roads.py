"""Road plan geometry: road strips, the dissolved corridor, overlaps and connected networks."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    count,
    count_distinct,
    expr,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    posexplode,
    struct,
)

from wayleave.functions.geometry import multipolygon
from wayleave.functions.patches import (
    bbox_intersection,
    patches_bbox,
    filter_by_bbox,
    region_patch,
    region_bbox,
)
from wayleave.kernels.edges import CAP_CHORDS
from wayleave.operators.components import label_components, build_links_by_key
from wayleave.operators.cover import Cover, build_cover_from_cells
from wayleave.operators.frames import skew_join, spread, union_by_name
from wayleave.operators.grid import CELL_KEY, cell_box, find_overlapping_boxes
from wayleave.operators.overlay import (
    Area,
    Meets,
    Outline,
    at_most,
    overlay,
    summed_area,
)
from wayleave.plans.corridor import (
    MIN_PIECE_AREA,
    build_corridor,
    road_edges,
    build_road_strips,
)
from wayleave.plans.layers import (
    PARCEL_KEY,
    drop_superseded,
    get_valid_outlines,
    shape,
    usable_roads,
)
from wayleave.session import materialize
from wayleave.sources.registry import Registry

TILE_SIZE = 500.0


def strip_measures(registry: Registry) -> DataFrame:
    """Return the strip half width, length, area and extent for each usable road with at least one edge."""
    roads = usable_roads(registry.road)
    dx = expr("patch.bx - patch.ax")
    dy = expr("patch.by - patch.ay")
    # End caps are approximated by chords, so their extent along an axis is set by the vertex closest to that axis.
    chord_angle = math.pi / CAP_CHORDS
    cap_extent = col("patch.r") * cos(
        pmod(atan2(dy, dx) + chord_angle / 2, chord_angle) - chord_angle / 2
    )

    def axis_span(axis: str) -> Column:
        endpoints = (f"patch.a{axis}", f"patch.b{axis}")
        return (
            F.max(greatest(*endpoints) + cap_extent)
            - F.min(least(*endpoints) - cap_extent)
        ).alias(f"span_{axis}")

    line_metrics = (
        road_edges(roads, "gid")
        .groupBy("gid", col("patch.r").cast("int").alias("half_width"))
        .agg(F.sum(hypot(dx, dy)).alias("road_length"), axis_span("x"), axis_span("y"))
    )
    areas = _strip_areas(build_road_strips(roads)).withColumnRenamed("road_gid", "gid")
    return line_metrics.join(areas, "gid").select(
        "gid", "half_width", "road_length", "area", "span_x", "span_y"
    )


def corridor_tiles(registry: Registry) -> DataFrame:
    """Return the dissolved corridor's `geom`, its area and the summed strip area for each map tile."""
    roads = usable_roads(registry.road)
    dissolved = build_corridor(roads, cell_size=TILE_SIZE).dissolve(
        area=Area("cover"), polygons=Outline("cover")
    )
    strips = build_road_strips(roads, TILE_SIZE).dissolve(area=Area("cover"))
    return (
        dissolved.where(col("area") >= MIN_PIECE_AREA)
        .join(
            strips.groupBy(*CELL_KEY).agg(summed_area("area").alias("strip_area")),
            list(CELL_KEY),
        )
        .select(
            col("cell_x").alias("tile_x"),
            col("cell_y").alias("tile_y"),
            at_most(col("area"), least("strip_area", lit(TILE_SIZE**2))).alias("area"),
            "strip_area",
            multipolygon("polygons").alias("geom"),
        )
    )


def corridor_area(registry: Registry) -> DataFrame:
    """Return a single row with the dissolved corridor area, the summed strip area and their difference."""
    roads = usable_roads(registry.road)
    dissolved_areas = build_corridor(roads).dissolve(area=Area("cover"))
    strip_areas = build_road_strips(roads).dissolve(strip_area=Area("cover"))
    return (
        union_by_name([dissolved_areas, strip_areas])
        .agg(
            summed_area("area").alias("area"),
            summed_area("strip_area").alias("strip_area"),
        )
        .withColumn(
            "overlap_area", col("strip_area") - at_most(col("area"), col("strip_area"))
        )
    )


def road_overlaps(registry: Registry) -> DataFrame:
    """Find usable road pairs whose strips overlap by at least 1 m², with the overlap's share of the smaller strip."""
    roads = usable_roads(registry.road)
    strips = build_road_strips(roads)
    strip_cells = materialize(
        strips.cells("strip")
        .withColumnRenamed("road_gid", "id")
        .withColumn("box", _strip_box_in_cell())
    )
    candidate_pairs = find_overlapping_boxes(strip_cells).withColumns(
        {name: filter_by_bbox(name, "common") for name in ("strip_a", "strip_b")}
    )
    overlaps = (
        overlay(
            spread(candidate_pairs, "id_a", "id_b", *CELL_KEY),
            col("common"),
            area=Area("strip_a", "strip_b"),
        )
        .groupBy(col("id_a").alias("gid_a"), col("id_b").alias("gid_b"))
        .agg(summed_area("area").alias("area"))
        .where(col("area") >= MIN_PIECE_AREA)
    )
    sections = _strip_areas(strips).join(
        roads.selectExpr("gid AS road_gid", "route"), "road_gid"
    )
    sections = materialize(sections.select("road_gid", struct("area", "route")))
    smaller_area = least("a.area", "b.area")
    return (
        overlaps.join(sections.toDF("gid_a", "a"), "gid_a")
        .join(sections.toDF("gid_b", "b"), "gid_b")
        .select(
            "gid_a",
            "gid_b",
            "area",
            (at_most(col("area"), smaller_area) / smaller_area).alias("share"),
            expr("(a.route = b.route) IS TRUE AS same_route"),
        )
    )


def road_networks(registry: Registry) -> DataFrame:
    """Label each usable road with its connected component of the corridor.

    To avoid pairwise comparisons, each road is matched to the dissolved corridor polygons it
    intersects. Roads that intersect the same polygon are connected.
    """
    roads = usable_roads(registry.road)
    polygons = (
        build_corridor(roads)
        .dissolve(polygons=Outline("cover"))
        .select(*CELL_KEY, posexplode("polygons").alias("polygon", "rings"))
        .select(*CELL_KEY, "polygon", region_patch("array(rings)").alias("ground"))
    )
    candidates = (
        build_road_strips(roads)
        .cells("strip")
        .join(polygons.hint("merge"), list(CELL_KEY))
        .withColumn(
            "common", bbox_intersection(patches_bbox("strip"), region_bbox("ground"))
        )
        .withColumn("strip", filter_by_bbox("strip", "common"))
        .where("size(strip) > 0")
        .transform(spread, "road_gid", *CELL_KEY)
    )
    intersections = materialize(
        overlay(candidates, col("common"), meets=Meets("strip", "ground")).where(
            "meets"
        )
    )
    links = build_links_by_key(intersections, "road_gid", [*CELL_KEY, "polygon"])
    labelled_roads = label_components(
        roads.select("gid", "route"), "gid", links, "network_gid"
    )
    network_sizes = labelled_roads.groupBy("network_gid").agg(
        count("*").alias("sections"), count_distinct("route").alias("routes")
    )
    return skew_join(labelled_roads, network_sizes, ["network_gid"]).select(
        "gid", "network_gid", "sections", "routes"
    )


def unmapped_land(registry: Registry) -> DataFrame:
    """Find usable roads with at least 1 m² of strip not covered by any current shape."""
    roads = usable_roads(registry.road)
    nearby_shapes = drop_superseded(
        build_corridor(roads).around(
            get_valid_outlines(registry).select(*PARCEL_KEY, "gid", shape())
        ),
        registry,
    )
    mapped_cover = build_cover_from_cells(
        materialize(nearby_shapes.select(*CELL_KEY, col("shape").alias("patch")))
    )
    strip_cells = mapped_cover.attach(
        build_road_strips(roads).cells("strip"), "land", _strip_box_in_cell()
    )
    return (
        overlay(
            strip_cells,
            _strip_box_in_cell(),
            whole=Area("strip"),
            bare=Area("strip", outside="land"),
        )
        .groupBy(col("road_gid").alias("gid"))
        .agg(
            summed_area("whole").alias("strip_area"),
            summed_area("bare").alias("unmapped_area"),
        )
        .where(col("unmapped_area") >= MIN_PIECE_AREA)
        .join(roads.select("gid", "route"), "gid")
        .select("gid", "route", "strip_area", "unmapped_area")
    )


def _strip_areas(strips: Cover) -> DataFrame:
    return (
        strips.dissolve(area=Area("cover"))
        .groupBy("road_gid")
        .agg(summed_area("area").alias("area"))
    )


def _strip_box_in_cell() -> Column:
    return bbox_intersection(patches_bbox("strip"), cell_box())
