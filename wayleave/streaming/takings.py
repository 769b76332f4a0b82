"""Incremental updates to takings as field outlines arrive or road sections are released.

Both streams persist the rest of the registry on first start, and each micro-batch looks up the subset it needs.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, isnull, lit, sequence, when
from pyspark.sql.streaming import StreamingQuery

from wayleave.functions.geometry import whole_area
from wayleave.operators.cover import build_cover_from_cells
from wayleave.operators.frames import skew_join, union_by_name
from wayleave.operators.grid import (
    CELL_KEY,
    CELL_SIZE,
    exceeds_cell_size,
    explode_to_cells,
)
from wayleave.operators.ordering import latest_per_group
from wayleave.operators.overlay import summed_area
from wayleave.plans.corridor import (
    deduplicate_strips,
    build_planned_corridor,
    road_edges,
)
from wayleave.plans.layers import (
    PARCEL_KEY,
    current_outlines,
    current_shapes,
    outline_rejection_reason,
    rejected_roads,
    shape,
    usable_roads,
)
from wayleave.plans.registers import is_house, taking_group_key, build_registers
from wayleave.session import run_in_parallel, materialize
from wayleave.sources.registry import Registry
from wayleave.sources.store import TOMBSTONE_COL, Release, Store
from wayleave.streaming.feed import Feed
from wayleave.streaming.opening import (
    build_initial_tables,
    load_owners_for_records,
    load_records_for_parcels,
)

# Shapes are bucketed by square map sheet. This is a sheet's side length in grid cells.
SHEET_CELLS = 16
# Estimated size of a stored shape. Only used to choose the number of buckets for the sheets.
_BYTES_PER_SHAPE = 100


def follow_field_outlines(
    registry: Registry, feed: Feed, store: Store
) -> list[StreamingQuery]:
    """Maintain `field_takings` from a feed of field outlines, valuing only the highest `gid` seen for each `num`."""
    fields = registry.only("field")
    if "corridor_cells" not in store.snapshot():
        store.publish(
            build_initial_tables(fields)
            | {"corridor_cells": build_planned_corridor(fields).placed}
        )
    corridor = build_cover_from_cells(store.read("corridor_cells"))

    def upsert_takings(release: Release, outlines: DataFrame) -> None:
        updates = latest_per_group(
            outlines.select("num", "gid", "district", "geom"), ["num"], ["gid"]
        )
        if "field_outlines" in release:
            existing = release.lookup(
                "field_outlines", updates.select("num")
            ).selectExpr("num", "gid AS standing")
            updates = (
                updates.join(existing, "num", "left")
                .where("standing IS NULL OR gid > standing")
                .drop("standing")
            )
        updates = release.upsert("field_outlines", updates, ["num"])
        shapes = updates.select(
            lit("field").alias("kind"), "num", "gid", "district", shape()
        )
        cells = explode_to_cells(shapes, "shape", extent=corridor.extent).select(
            *CELL_KEY
        )
        intersections = replace(
            corridor, placed=release.lookup("corridor_cells", cells)
        ).intersect(shapes)
        subset = load_records_for_parcels(shapes, fields, release)
        subset = load_owners_for_records(
            subset.records.join(shapes, PARCEL_KEY, "left_semi"), subset, release
        )
        valuations = build_registers(subset, intersections).select(
            "num", "owner_id", "area", "area_money", "sum_money"
        )
        takings = (
            updates.select("num", "gid")
            .join(valuations, "num", "left")
            .withColumn(TOMBSTONE_COL, isnull("area"))
        )
        release.upsert("field_takings", takings, ["num"])

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        checked_df = batch_df.withColumn("status", outline_rejection_reason())
        rejected_df = checked_df.where("status IS NOT NULL").dropDuplicates(["gid"])
        quarantine = partial(release.upsert, "outline_quarantine", rejected_df, ["gid"])
        run_in_parallel(
            store.spark,
            quarantine,
            partial(upsert_takings, release, checked_df.where("status IS NULL")),
        )

    return [feed.deliver(feed.read(), store, "field_takings", process_batch)]


def follow_road_releases(
    registry: Registry, feed: Feed, store: Store
) -> list[StreamingQuery]:
    """Maintain `road_takings` from a feed of road sections. Each batch adds only area not taken by an earlier one."""

    def upsert_takings(release: Release, roads: DataFrame) -> None:
        if "released_roads" in release:
            roads = roads.join(
                release.lookup("released_roads", roads.select("gid")),
                "gid",
                "left_anti",
            )
        strips = deduplicate_strips(release.append("released_roads", roads))
        patches = explode_to_cells(
            road_edges(strips, col("gid").alias("road_gid"), "copies"), "patch"
        )
        deltas = _compute_taking_deltas(
            release,
            release.append(
                "released_cells", patches.withColumn("release", lit(release.number))
            ),
        )
        if "road_takings" in release:
            deltas = _apply_taking_deltas(
                deltas, release.lookup("road_takings", deltas.select(*PARCEL_KEY))
            )
        release.upsert("road_takings", deltas, PARCEL_KEY)

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        batch_df = batch_df.dropDuplicates(["gid"])
        quarantine = partial(
            release.upsert, "road_quarantine", rejected_roads(batch_df), ["gid"]
        )
        run_in_parallel(
            store.spark,
            quarantine,
            partial(upsert_takings, release, usable_roads(batch_df)),
        )

    if "mapped_shapes" not in store.snapshot():
        _publish_map_tables(registry, store)
    return [feed.deliver(feed.read(), store, "road_takings", process_batch)]


def _publish_map_tables(registry: Registry, store: Store) -> None:
    """Publish the house units and the current shapes. Shapes are bucketed by map sheet directly from the scan."""
    houses = registry.only("house")
    footprints = current_shapes(houses, whole_area().alias("footprint")).select(
        *PARCEL_KEY, "footprint"
    )
    units = houses.records.select(*PARCEL_KEY, taking_group_key()).join(
        footprints, PARCEL_KEY, "left"
    )

    def write_shapes(release: Release) -> None:
        shapes = current_outlines(registry, shape()).select(
            *PARCEL_KEY, "shape", *map(_shape_sheet_index, "xy")
        )
        estimated_bytes = _BYTES_PER_SHAPE * registry.layers.count()
        release.replace_for_lookup(
            "mapped_shapes", shapes, ["sheet_x", "sheet_y"], estimated_bytes
        )

    with store.release() as release:
        run_in_parallel(
            store.spark,
            partial(write_shapes, release),
            partial(release.replace, {"house_units": units}),
        )


def _compute_taking_deltas(release: Release, new: DataFrame) -> DataFrame:
    """Return the road count and added area (footprint for houses) of each taking that intersects the `new` patches.

    A single pass measures each new strip on its own (`sign` 0) and, within those strips' cells, the
    corridor with them (1) and without them (-1). The signed sum of the areas is the newly taken area.
    Duplicate strips are measured once, but every copy adds to the road count.
    """
    cells = new.select(*CELL_KEY).distinct()
    prior_cells = release.lookup("released_cells", cells).where(
        col("release") < release.number
    )
    prior_patches = skew_join(prior_cells.select(*CELL_KEY, "patch"), cells, CELL_KEY)
    signed_dfs = [
        (new, [0]),
        (new.select(*CELL_KEY, "patch"), [1]),
        (prior_patches, [1, -1]),
    ]
    patches = materialize(
        union_by_name(
            df.withColumn("sign", explode(lit(signs))) for df, signs in signed_dfs
        )
    )
    deltas = materialize(
        build_cover_from_cells(patches, ["sign", "road_gid", "copies"])
        .intersect(
            release.lookup("mapped_shapes", _find_candidate_sheets(cells)).select(
                *PARCEL_KEY, "shape"
            )
        )
        .groupBy("kind", taking_group_key(), "road_gid", "copies")
        .agg(F.sum(col("sign") * col("area")).alias("area"))
        .groupBy("kind", "lot")
        .agg(summed_area("area").alias("area"), F.sum("copies").alias("sections"))
        .where("sections > 0")
    )
    units = release.lookup("house_units", deltas.where(is_house()).select("lot"))
    houses = skew_join(units, deltas, ["kind", "lot"]).select(
        *PARCEL_KEY, "footprint", "sections"
    )
    return deltas.where(~is_house()).withColumnRenamed("lot", "num").union(houses)


def _shape_sheet_index(axis: str) -> Column:
    """Return the sheet index of a shape's minimum bounding-box corner, or null if the shape is larger than a sheet."""
    sheet_size = SHEET_CELLS * CELL_SIZE
    return when(
        ~exceeds_cell_size("shape", sheet_size),
        floor(col(f"shape.a{axis}") / sheet_size),
    ).alias(f"sheet_{axis}")


def _find_candidate_sheets(cells: DataFrame) -> DataFrame:
    """Return the keys of sheets whose shapes may intersect `cells`, plus the null key for oversized shapes."""
    for axis in "xy":
        first, last = (
            floor((col(f"cell_{axis}") + offset) / SHEET_CELLS)
            for offset in (-SHEET_CELLS - 1, 1)
        )
        cells = cells.withColumn(f"sheet_{axis}", explode(sequence(first, last)))
    return cells.selectExpr(
        "stack(2, sheet_x, sheet_y, NULL, NULL) AS (sheet_x, sheet_y)"
    )


def _apply_taking_deltas(deltas: DataFrame, takings: DataFrame) -> DataFrame:
    prior_totals = takings.selectExpr(
        *PARCEL_KEY, "area AS old_area", "sections AS old_sections"
    )
    return deltas.join(prior_totals, PARCEL_KEY, "left").selectExpr(
        *PARCEL_KEY,
        "if(kind = 'house', area, area + coalesce(old_area, 0)) AS area",
        "sections + coalesce(old_sections, 0) AS sections",
    )
