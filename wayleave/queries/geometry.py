"""Spatial queries over roads, the corridor and mapped shapes."""

from pyspark.sql import DataFrame, SparkSession

from wayleave.plans import budget, corridor, layers, parcels, roads, roadside
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import LAND_KINDS
from wayleave.sources.store import Store


def road_strips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the length, area and extent of the strip of land required by each road section."""
    return roads.strip_measures(Registry.open(spark, folder))


def corridor_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dissolved corridor in 500 metre tiles, and return the dissolved and summed strip areas per tile."""
    tiles = roads.corridor_tiles(Registry.open(spark, folder))
    return (
        Store.fresh(spark, "corridor")
        .publish({"corridor_tiles": tiles})
        .read("corridor_tiles")
        .drop("geom")
    )


def corridor_area(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total corridor area and the area that overlapping strips would double-count."""
    return roads.corridor_area(Registry.open(spark, folder))


def corridor_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Join each field, pond and house to every road section whose strip it intersects."""
    return corridor.find_section_hits(Registry.open(spark, folder))


def land_clips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outline of each field and pond clipped to the corridor."""
    return corridor.clip_outlines(Registry.open(spark, folder).only(*LAND_KINDS))


def shape_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total area and perimeter of each current shape."""
    return layers.shape_measures(Registry.open(spark, folder))


def building_takings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the buildings taken by the corridor, with the count of units taken only because another unit is hit."""
    return budget.building_takings(Registry.open(spark, folder))


def road_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlapping road sections, such as junctions, dual carriageways and duplicates."""
    return roads.road_overlaps(Registry.open(spark, folder))


def road_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Split the road plan into connected components that can be acquired separately."""
    return roads.road_networks(Registry.open(spark, folder))


def parcel_remnants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the remnants of each field and pond cut by the road, and whether the parcel is split."""
    return parcels.compute_remnants(Registry.open(spark, folder).only(*LAND_KINDS))


def houses_near_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Find untaken houses within 30 metres of a road's edge."""
    return roadside.houses_near_roads(Registry.open(spark, folder))


def chainage_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distances along each road section at which it enters and leaves each parcel and house."""
    return roadside.chainage_schedule(Registry.open(spark, folder))
