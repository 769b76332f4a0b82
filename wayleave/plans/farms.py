"""Farmland analysis by ownership and field adjacency.

Two fields are *neighbours* if they have an edge with the same two endpoints, in either order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    sort_array,
    struct,
)

from wayleave.functions.geometry import edges, whole_area
from wayleave.functions.money import sum_or_zero
from wayleave.functions.patches import region_patch
from wayleave.operators.components import label_components, build_links_by_key
from wayleave.operators.cover import build_cover_from_cells
from wayleave.operators.distances import find_nearest_sources
from wayleave.operators.frames import skew_join
from wayleave.operators.overlay import at_most, summed_area
from wayleave.operators.seams import find_connected_regions
from wayleave.operators.sieve import Sieve
from wayleave.plans.corridor import (
    MIN_PIECE_AREA,
    build_planned_corridor,
    find_shape_hits,
)
from wayleave.plans.layers import (
    PARCEL_KEY,
    current_shapes,
    drop_superseded,
    get_valid_outlines,
    shape,
)
from wayleave.plans.registers import owned_records
from wayleave.session import materialize
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import LAND_KINDS

# Side length, in metres, of the spatial blocks that group fields for the shortest-path search to the roads.
ACCESS_BLOCK_SIZE = 8000.0
_BORDER_KEY = ["ax", "ay", "bx", "by"]


def farmland_loss(registry: Registry) -> DataFrame:
    """Return the fraction of field area lost and the area lost per household member for each affected owner."""
    return (
        _with_taken_area(_owned_fields(registry), registry)
        .groupBy("owner_id")
        .agg(
            count("*").alias("fields_held"),
            count("taken_area").alias("fields_hit"),
            F.sum("area").alias("held_area"),
            F.sum("taken_area").alias("taken_area"),
        )
        .where("fields_hit > 0")
        .join(registry.owners.select("owner_id", "members"), "owner_id")
        .withColumn(
            "lost_share",
            expr("CASE WHEN held_area > 0 THEN taken_area / held_area END"),
        )
        .withColumn(
            "taken_per_member",
            expr("CASE WHEN members > 0 THEN taken_area / members END"),
        )
        .drop("members")
    )


def taken_land(registry: Registry) -> DataFrame:
    """Return each owner's billed field and pond area, plus its area and piece count after dissolving."""
    land = registry.only(*LAND_KINDS)
    fragments = drop_superseded(
        build_planned_corridor(land).fragments(
            get_valid_outlines(land).select(*PARCEL_KEY, "gid", shape())
        ),
        land,
    )
    fragments = materialize(
        fragments.join(owned_records(land).select(*PARCEL_KEY, "owner_id"), PARCEL_KEY)
    )
    billed_totals = fragments.groupBy("owner_id").agg(
        count_distinct(*PARCEL_KEY).alias("parcels"),
        summed_area("area").alias("billed_area"),
    )
    owner_cover = build_cover_from_cells(
        fragments.where("size(polygons) > 0").withColumn(
            "patch", region_patch("polygons")
        ),
        ["owner_id"],
    )
    dissolved_totals = (
        find_connected_regions(owner_cover)
        .groupBy("owner_id")
        .agg(
            summed_area("area").alias("dissolved_area"),
            count_if(col("area") >= MIN_PIECE_AREA).alias("pieces"),
        )
    )
    return (
        billed_totals.join(dissolved_totals, "owner_id", "left")
        .fillna(0, ["dissolved_area", "pieces"])
        .withColumn(
            "dissolved_area", at_most(col("dissolved_area"), col("billed_area"))
        )
    )


def contiguous_holdings(registry: Registry) -> DataFrame:
    """Return the connected components of each owner's fields, labelled by minimum `num`, with the area taken."""
    fields = materialize(_owned_fields(registry, "geom"))
    links = build_links_by_key(
        _explode_borders(fields, "num", "owner_id"), "num", ["owner_id", *_BORDER_KEY]
    )
    return (
        label_components(
            _with_taken_area(fields.drop("geom"), registry), "num", links, "holding"
        )
        .groupBy("holding", "owner_id")
        .agg(
            count("*").alias("field_count"),
            F.sum("area").alias("area"),
            sum_or_zero("taken_area").alias("taken_area"),
        )
    )


def neighbour_notices(registry: Registry) -> DataFrame:
    """Return fields outside the corridor that border a field it intersects, with the shared border length."""
    registry = registry.only("field")
    fields = materialize(_with_taken_area(current_shapes(registry, "geom"), registry))
    taken_borders = _explode_borders(fields.where("taken_area IS NOT NULL"), "num")
    shared_borders = materialize(
        _filter_shared_borders(
            _explode_borders(fields.where("taken_area IS NULL"), "num"), taken_borders
        ).distinct()
    )
    # Deduplicate taken fields by the borders they share with unaffected fields before the join, keeping a count.
    deduplicated_borders = (
        _filter_shared_borders(taken_borders, shared_borders)
        .groupBy("num")
        .agg(sort_array(collect_set(struct(*_BORDER_KEY))).alias("shown"))
        .groupBy("shown")
        .agg(F.min("num").alias("first_alike"), count("*").alias("alike"))
        .select("first_alike", "alike", inline("shown"))
    )
    neighbours = (
        shared_borders.join(deduplicated_borders.hint("merge"), _BORDER_KEY)
        .select("num", "first_alike", "alike")
        .distinct()
    )
    return (
        neighbours.groupBy("num")
        .agg(F.sum("alike").alias("taken_neighbours"))
        .join(
            shared_borders.groupBy("num").agg(
                expr("sum(hypot(bx - ax, by - ay)) AS shared_length")
            ),
            "num",
        )
        .join(owned_records(registry).select("num", "owner_id"), "num", "left")
        .select("num", "owner_id", "taken_neighbours", "shared_length")
    )


def access_hops(registry: Registry) -> DataFrame:
    """For each field, return the nearest field intersecting the corridor and the hop count (borders crossed) to it."""
    registry = registry.only("field")
    node = concat(lit("field "), "num").alias("node")
    fields = materialize(current_shapes(registry, "geom", node))
    nearest_sources = find_nearest_sources(
        _build_adjacency_links(fields), find_shape_hits(registry).select(node)
    )
    return fields.join(nearest_sources.hint("merge"), "node", "left").selectExpr(
        "num",
        "int(distance / 2) AS hops",
        "substring(source, length('field ') + 1) AS access_num",
    )


def _build_adjacency_links(fields: DataFrame) -> DataFrame:
    """Build graph links of length 2 between neighbouring fields.

    A border shared by more than two fields becomes an intermediate node at distance 1 from each,
    so the link count grows linearly rather than quadratically with duplicate geometries.
    """
    borders = _explode_borders(fields, "node")
    aggregations = (
        F.min("node").alias("one"),
        F.max("node").alias("other"),
        count("*").alias("n"),
    )
    shared_borders = materialize(
        borders.groupBy(*_BORDER_KEY).agg(*aggregations).where("one != other")
    )
    direct_links = shared_borders.where("n = 2").selectExpr(
        "one AS node", "other AS peer", "2 AS length", "ax", "ay"
    )
    high_degree_borders = shared_borders.where("n > 2")
    field_border_pairs = (
        Sieve.of(high_degree_borders, _BORDER_KEY)
        .passing(borders)
        .join(high_degree_borders, _BORDER_KEY, "left_semi")
    )
    border_links = field_border_pairs.selectExpr(
        "node",
        "concat_ws(' ', 'border', ax + 0D, ay + 0D, bx + 0D, by + 0D) AS peer",
        "1 AS length",
        "ax",
        "ay",
    )
    block_key = struct(
        *(floor(col(f"a{axis}") / ACCESS_BLOCK_SIZE).alias(axis) for axis in "xy")
    )
    return (
        direct_links.union(border_links)
        .select("node", "peer", "length", block_key.alias("place"))
        .distinct()
    )


def _explode_borders(fields: DataFrame, *columns: str) -> DataFrame:
    """Explode fields into one row per edge, with the endpoints in lexicographic order."""
    reversed_edge = "named_struct('ax', e.bx, 'ay', e.by, 'bx', e.ax, 'by', e.ay)"
    return (
        fields.select(*columns, explode(edges("flatten(geom.polygons)")).alias("e"))
        .selectExpr(
            *columns,
            f"if(e.ax < e.bx OR (e.ax = e.bx AND e.ay < e.by), e, {reversed_edge}) AS e",
        )
        .select(*columns, "e.*")
    )


def _filter_shared_borders(borders: DataFrame, other_borders: DataFrame) -> DataFrame:
    return skew_join(
        borders,
        other_borders.select(*_BORDER_KEY).distinct().hint("merge"),
        _BORDER_KEY,
    )


def _owned_fields(registry: Registry, *columns: str) -> DataFrame:
    field_registry = registry.only("field")
    shapes = current_shapes(field_registry, whole_area().alias("area"), *columns)
    return shapes.join(owned_records(field_registry).select("num", "owner_id"), "num")


def _with_taken_area(fields: DataFrame, registry: Registry) -> DataFrame:
    """Add `taken_area`, which is null for fields that do not intersect the corridor."""
    return fields.join(
        find_shape_hits(registry.only("field")).selectExpr("num", "area AS taken_area"),
        "num",
        "left",
    )
