"""Validation, deduplication and basic measurements for the map layers.

A parcel's *current shape* is its well-formed row with the highest gid. A road is *usable* if
it is well-formed and at least two metres wide.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    flatten,
    lit,
    size,
    when,
)
from pyspark.sql.types import IntegralType

from wayleave.functions.geometry import (
    line_defect,
    line_is_well_formed,
    outline_defect,
    outline_is_well_formed,
    perimeter,
    whole_area,
)
from wayleave.functions.patches import region_patch
from wayleave.operators.frames import skew_join
from wayleave.operators.ordering import latest_per_group
from wayleave.operators.sieve import Sieve
from wayleave.session import materialize, checkpoint_dataframe
from wayleave.sources.registry import Registry

PARCEL_KEY = ["kind", "num"]
MIN_ROAD_WIDTH = 2
BROADCAST_GIDS = 2_000_000
# Approximate broadcast size of a parcel number relative to a gid.
_GIDS_PER_NUMBER = 2


def road_rejection_reason() -> Column:
    """Return the reason a road row is unusable, or null if it is usable."""
    return coalesce(
        line_defect(), when(coalesce("width", lit(0)) < MIN_ROAD_WIDTH, "no_width")
    )


def outline_rejection_reason() -> Column:
    """Return the reason a layer row fails row-level validation, or null if it passes."""
    return coalesce(outline_defect(), when(col("num").isNull(), "null_num"))


def usable_roads(road: DataFrame) -> DataFrame:
    """Return the roads that are well-formed and meet the minimum width."""
    return road.where((col("width") >= MIN_ROAD_WIDTH) & line_is_well_formed())


def half_width(roads: DataFrame) -> Column:
    """Return half of `width`, using integer division if the column has an integral type."""
    is_integral = isinstance(roads.schema["width"].dataType, IntegralType)
    return expr("width div 2" if is_integral else "width / 2")


def get_valid_outlines(registry: Registry) -> DataFrame:
    """Return the well-formed layer rows that have a parcel number, including superseded versions."""
    if registry.layers_are_clean:
        return registry.layers
    return registry.layers.where(col("num").isNotNull() & outline_is_well_formed())


def current_shapes(registry: Registry, *columns: Column | str) -> DataFrame:
    """Return kind, num, gid and `columns` for the current shapes. The columns are computed before the shuffle."""
    outlines = get_valid_outlines(registry).select(*PARCEL_KEY, "gid", *columns)
    return (
        outlines
        if registry.layers_are_clean
        else latest_per_group(outlines, PARCEL_KEY, ["gid"])
    )


def current_outlines(registry: Registry, *columns: Column | str) -> DataFrame:
    """Like `current_shapes`, but for wide columns such as geometry: only rows with duplicate keys are shuffled."""
    outlines = get_valid_outlines(registry).select(*PARCEL_KEY, "gid", *columns)
    if registry.layers_are_clean:
        return outlines
    duplicate_filter = Sieve.of(
        checkpoint_dataframe(
            registry.layers.groupBy(*PARCEL_KEY).count().where("count > 1")
        ),
        PARCEL_KEY,
    )
    return duplicate_filter.others(outlines).union(
        latest_per_group(duplicate_filter.passing(outlines), PARCEL_KEY, ["gid"])
    )


def with_validated_layers(registry: Registry) -> Registry:
    """Return the registry with layer validation materialized, so later key-only queries avoid decoding geometry."""
    if registry.layers_are_clean or registry.layer_checks is not None:
        return registry
    registry = replace(
        registry, layer_checks=materialize(_layer_validation_status(registry))
    )
    resurveys = materialize(find_resurveyed_parcels(registry))
    can_broadcast = resurveys.count() <= BROADCAST_GIDS // _GIDS_PER_NUMBER
    return replace(
        registry,
        layer_resurveys=resurveys.hint("broadcast" if can_broadcast else "merge"),
    )


def current_gids(registry: Registry) -> DataFrame:
    """Return kind, num and gid for the current shapes."""
    valid_keys = (
        _layer_validation_status(registry)
        .where("status IS NULL")
        .select(*PARCEL_KEY, "gid")
    )
    if registry.layer_resurveys is None:
        return valid_keys.groupBy(*PARCEL_KEY).agg(F.max("gid").alias("gid"))
    return valid_keys.join(
        find_resurveyed_parcels(registry), PARCEL_KEY, "left_anti"
    ).union(find_resurveyed_parcels(registry))


def with_outlines(
    df: DataFrame, registry: Registry, *columns: Column | str
) -> DataFrame:
    """Left join `columns` from the layers on kind and gid. Rows with a null gid get nulls.

    The scan is prefiltered by gid, using a `Sieve` if there are too many to broadcast, so little unneeded geometry is shuffled.
    """
    df = materialize(df)
    join_keys = df.select("kind", "gid")
    layers = registry.layers
    if (key_count := join_keys.count()) <= BROADCAST_GIDS:
        layers = layers.join(broadcast(join_keys), ["kind", "gid"], "left_semi")
    else:
        layers = Sieve.of(join_keys, ["kind", "gid"], key_count).passing(layers)
    return df.join(layers.drop("num").hint("merge"), ["kind", "gid"], "left").select(
        *df.columns, *columns
    )


def find_resurveyed_parcels(registry: Registry) -> DataFrame:
    """Return kind, num and `newest_gid` for the few parcels with more than one well-formed outline."""
    if registry.layer_resurveys is not None:
        return registry.layer_resurveys.where(col("kind").isin(*registry.kinds))
    valid_keys = _layer_validation_status(registry).where("status IS NULL")
    versions = valid_keys.groupBy(*PARCEL_KEY).agg(
        F.max("gid").alias("newest_gid"), count("*").alias("n")
    )
    return versions.where("n > 1").drop("n")


def drop_superseded(df: DataFrame, registry: Registry) -> DataFrame:
    """Drop rows whose kind, num and gid refer to a superseded outline.

    Spatial operations run on all outlines directly from the scan and are filtered afterwards,
    which avoids shuffling the geometry by parcel number.
    """
    if registry.layers_are_clean:
        return df
    return (
        skew_join(df, find_resurveyed_parcels(registry), PARCEL_KEY, "left")
        .where(~_is_superseded())
        .drop("newest_gid")
    )


def shape() -> Column:
    """Convert a row's outline to the patch format used by the spatial operators."""
    return region_patch().alias("shape")


def shape_centre() -> list[Column]:
    """Return the x and y coordinates of the centre of a row's bounding box."""
    bbox = region_patch()
    return [((bbox.ax + bbox.bx) / 2).alias("x"), ((bbox.ay + bbox.by) / 2).alias("y")]


def rejected_outlines(registry: Registry, keys_only: bool = False) -> DataFrame:
    """Return invalid or superseded parcel layer rows, or only their keys, with the reason in `status`."""
    validated = (
        _layer_validation_status(registry)
        if keys_only
        else registry.layers.withColumn("status", outline_rejection_reason())
    )
    joined = skew_join(validated, find_resurveyed_parcels(registry), PARCEL_KEY, "left")
    status = coalesce("status", when(_is_superseded(), "superseded"))
    return (
        joined.withColumn("status", status)
        .where("status IS NOT NULL")
        .drop("newest_gid")
    )


def rejected_roads(road: DataFrame) -> DataFrame:
    """Return unusable road rows, with the reason in `status`."""
    return road.withColumn("status", road_rejection_reason()).where(
        "status IS NOT NULL"
    )


def shape_measures(registry: Registry) -> DataFrame:
    """Compute the polygon count, hole count, total area and perimeter of each current shape."""
    return current_shapes(
        registry,
        size("geom.polygons").alias("polygons"),
        (size(flatten("geom.polygons")) - size("geom.polygons")).alias("holes"),
        whole_area().alias("area"),
        perimeter().alias("perimeter"),
    )


def _layer_validation_status(registry: Registry) -> DataFrame:
    """Return kind, num and gid for every layer row, with any row-level rejection reason in `status`."""
    if registry.layer_checks is not None:
        return registry.layer_checks.where(col("kind").isin(*registry.kinds))
    status = (
        lit(None).cast("string")
        if registry.layers_are_clean
        else outline_rejection_reason()
    )
    return registry.layers.select(*PARCEL_KEY, "gid", status.alias("status"))


def _is_superseded() -> Column:
    return expr("(gid < newest_gid) IS TRUE")
