"""Apply the acquisition to the registry, producing the map and records as they are once the road is built.

One release contains, for each kind, `<kind>_parcels` (num, piece, area, geom) and `<kind>_parcel_records`
(num, piece and the record's values), plus `struck_out`, the keys of fully acquired parcels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, lit, posexplode, sort_array

from wayleave.functions.geometry import multipolygon, polygon_areas
from wayleave.functions.patches import region_bbox
from wayleave.operators.cover import Cover
from wayleave.operators.frames import skew_join, spread, union_by_name
from wayleave.operators.overlay import Area, Outline, overlay
from wayleave.operators.sieve import Sieve
from wayleave.plans.corridor import (
    MIN_PIECE_AREA,
    build_planned_corridor,
    find_shape_hits,
)
from wayleave.plans.layers import (
    PARCEL_KEY,
    with_validated_layers,
    current_gids,
    drop_superseded,
    get_valid_outlines,
    find_resurveyed_parcels,
    shape,
)
from wayleave.plans.registers import taking_group_key
from wayleave.session import materialize
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import KINDS, LAND_KINDS
from wayleave.sources.store import Snapshot, Store

# In square metres. Land parcels that lose less than this keep their original geometry.
MIN_CUT_AREA = 0.01


def apply_conveyance(registry: Registry, store: Store) -> Snapshot:
    """Remove acquired buildings, replace cut parcels with their remaining pieces, and publish the rest as piece 0."""
    registry, corridor = with_validated_layers(registry), build_planned_corridor(
        registry
    )
    cut_land = _subtract_corridor(registry.only(*LAND_KINDS), corridor)
    affected = materialize(
        union_by_name(
            [cut_land, _find_acquired_houses(registry.only("house"), corridor)]
        )
    )
    pieces = affected.select(
        *PARCEL_KEY, posexplode("pieces").alias("place", "rest")
    ).select(
        *PARCEL_KEY,
        (col("place") + 1).alias("piece"),
        "rest.area",
        multipolygon("array(rest.rings)").alias("geom"),
    )
    removed_keys = affected.where("coalesce(array_size(pieces), 0) = 0").select(
        *PARCEL_KEY
    )
    # Most outlines are neither affected nor superseded, so the prefilter lets them be written without a shuffle.
    prefilter = Sieve.of(
        materialize(
            union_by_name([affected, find_resurveyed_parcels(registry)]).select(
                *PARCEL_KEY
            )
        ),
        PARCEL_KEY,
    )
    tables = {"struck_out": removed_keys}
    for kind in KINDS:
        kind_registry = registry.only(kind)
        kind_pieces = pieces.where(col("kind") == kind)
        unaffected_candidates = drop_superseded(
            prefilter.passing(get_valid_outlines(kind_registry)), kind_registry
        ).join(affected.hint("merge"), PARCEL_KEY, "left_anti")
        unaffected_outlines = union_by_name(
            [prefilter.others(get_valid_outlines(kind_registry)), unaffected_candidates]
        )
        unaffected_parcels = overlay(
            unaffected_outlines.select(*PARCEL_KEY, "geom", shape()),
            region_bbox("shape"),
            area=Area("shape"),
        )
        tables[f"{kind}_parcels"] = (
            union_by_name([kind_pieces, unaffected_parcels])
            .fillna({"piece": 0})
            .drop("kind")
        )
        remaining_records = kind_registry.records.join(
            removed_keys.hint("merge"), PARCEL_KEY, "left_anti"
        )
        records = remaining_records.join(
            kind_pieces.select(*PARCEL_KEY, "piece").hint("merge"), PARCEL_KEY, "left"
        )
        tables[f"{kind}_parcel_records"] = records.fillna({"piece": 0}).drop("kind")
    return store.publish(tables)


def conveyed_parcels(snapshot: Snapshot) -> DataFrame:
    """Return every parcel in the post-acquisition registry that has a record or a shape."""
    return union_by_name(
        snapshot.read(f"{kind}_parcel_records")
        .join(snapshot.read(f"{kind}_parcels"), ["num", "piece"], "full")
        .select(
            lit(kind).alias("kind"),
            "num",
            "piece",
            "owner_id",
            "type_code",
            "area",
            "geom",
        )
        for kind in KINDS
    )


def _subtract_corridor(land: Registry, corridor: Cover) -> DataFrame:
    """Return the fields and ponds cut by the corridor, with their remaining `pieces` (area, rings), largest first."""
    candidates = drop_superseded(
        corridor.cut(get_valid_outlines(land).select(*PARCEL_KEY, "gid", shape())), land
    )
    measures = {
        "taken": Area("shape", "parts"),
        "rings": Outline("shape", outside="parts"),
    }
    sorted_pieces = sort_array(arrays_zip("area", "rings"), asc=False)
    return (
        overlay(spread(candidates, "gid"), region_bbox("shape"), **measures)
        .where(col("taken") >= MIN_CUT_AREA)
        .withColumn("area", polygon_areas("rings"))
        .select(
            *PARCEL_KEY,
            F.filter(sorted_pieces, lambda piece: piece.area >= MIN_PIECE_AREA).alias(
                "pieces"
            ),
        )
    )


def _find_acquired_houses(houses: Registry, corridor: Cover) -> DataFrame:
    """Return the keys of all recorded or mapped units in buildings that intersect the corridor."""
    units = houses.records.select(*PARCEL_KEY).union(
        current_gids(houses).select(*PARCEL_KEY)
    )
    buildings = find_shape_hits(houses, corridor).select(taking_group_key()).distinct()
    return (
        skew_join(units.withColumn("lot", taking_group_key()), buildings, ["lot"])
        .select(*PARCEL_KEY)
        .distinct()
    )
