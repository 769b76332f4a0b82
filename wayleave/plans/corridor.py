"""Build road corridors and find the shapes that intersect them.

A road's *strip* is its centre line buffered by half its width. The *corridor* is the
union of the strips of all usable roads, so land under two roads is paid for once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, size

from wayleave.functions.geometry import edges, multipolygon, perimeter, polygon_areas
from wayleave.functions.patches import capsule_patch
from wayleave.operators.cover import Cover, build_cover
from wayleave.operators.grid import CELL_SIZE
from wayleave.plans.layers import (
    PARCEL_KEY,
    half_width,
    drop_superseded,
    get_valid_outlines,
    shape,
    usable_roads,
)
from wayleave.session import materialize
from wayleave.sources.registry import Registry

# Minimum area, in square metres, for a connected region of land to count as a piece.
MIN_PIECE_AREA = 1.0


def road_edges(roads: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode usable roads into one row per edge, with `columns` and the buffered edge as `patch`."""
    exploded = roads.select(
        *columns,
        half_width(roads).alias("_r"),
        explode(edges("geom.lines")).alias("_edge")
    )
    return exploded.withColumn("patch", capsule_patch("_edge", "_r")).drop(
        "_edge", "_r"
    )


def build_corridor(
    roads: DataFrame, group_keys: Sequence[str] = (), cell_size: float = CELL_SIZE
) -> Cover:
    """Build the corridor of the given usable roads, or one per group if `group_keys` (e.g. route, scenario) is set."""
    return build_cover(road_edges(roads, *group_keys), group_keys, cell_size)


def build_planned_corridor(registry: Registry) -> Cover:
    """Build the corridor of the whole road plan."""
    return build_corridor(usable_roads(registry.road))


def build_road_strips(roads: DataFrame, cell_size: float = CELL_SIZE) -> Cover:
    """Build a separate strip for each of the given usable roads, keyed by `road_gid`."""
    return build_corridor(
        roads.withColumnRenamed("gid", "road_gid"), ["road_gid"], cell_size
    )


def deduplicate_strips(roads: DataFrame) -> DataFrame:
    """Deduplicate usable roads by `geom` and `width`, returning the minimum `gid` and the row count as `copies`."""
    return roads.groupBy("geom", "width").agg(
        F.min("gid").alias("gid"), count("*").alias("copies")
    )


def find_shape_hits(registry: Registry, corridor: Cover | None = None) -> DataFrame:
    """Return the current shapes intersecting a corridor: corridor keys, kind, num, gid, district and overlap area.

    Land and houses are processed separately downstream. When both are present, the result is
    checkpointed so that this step, the most expensive in most plans, runs only once.
    """
    corridor = corridor or build_planned_corridor(registry)
    hits = drop_superseded(corridor.intersect(_candidate_shapes(registry)), registry)
    return materialize(hits) if {"house"} < set(registry.kinds) else hits


def clip_shapes_to_corridor(
    registry: Registry, corridor: Cover | None = None
) -> DataFrame:
    """Like `find_shape_hits`, but include the geometry clipped to the corridor as `geom`."""
    corridor = corridor or build_planned_corridor(registry)
    clipped = drop_superseded(corridor.clip(_candidate_shapes(registry)), registry)
    return clipped.withColumn("geom", multipolygon("polygons")).drop("polygons")


def find_section_hits(registry: Registry, roads: DataFrame | None = None) -> DataFrame:
    """Return intersecting (current shape, road strip) pairs with their overlap area. `roads` defaults to all usable roads."""
    pairs = build_road_strips(
        usable_roads(registry.road) if roads is None else roads
    ).intersect(_candidate_shapes(registry))
    return drop_superseded(pairs, registry).select(*PARCEL_KEY, "road_gid", "area")


def clip_outlines(registry: Registry) -> DataFrame:
    """Return the outline of the land taken from each shape, with its area, perimeter and piece count."""
    return clip_shapes_to_corridor(registry).select(
        *PARCEL_KEY,
        "area",
        perimeter().alias("perimeter"),
        size(piece_areas("geom.polygons")).alias("pieces"),
        "geom"
    )


def piece_areas(polygons_column: str) -> Column:
    """Return the areas of the traced polygons that are at least `MIN_PIECE_AREA`."""
    return F.filter(polygon_areas(polygons_column), lambda area: area >= MIN_PIECE_AREA)


def _candidate_shapes(registry: Registry) -> DataFrame:
    return get_valid_outlines(registry).select(*PARCEL_KEY, "gid", "district", shape())
