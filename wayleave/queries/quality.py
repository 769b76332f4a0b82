"""Data quality checks on the records, map layers and registers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wayleave.jobs.compensation import fault_table, stacked
from wayleave.operators.frames import union_by_name
from wayleave.plans import faults, identity, parcels, repair, roads
from wayleave.plans.corridor import find_shape_hits
from wayleave.plans.registers import build_registers
from wayleave.session import run_in_parallel
from wayleave.sources.registry import Registry, read_evidence
from wayleave.sources.store import Store


def record_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return records with no matching owner, type or shape, whether or not they are taken."""
    registry = Registry.open(spark, folder)
    fault_dfs = run_in_parallel(
        spark, *(partial(fault_table, registry, kind) for kind in registry.kinds)
    )
    tables = {
        f"{kind}_fault": df for kind, df in zip(registry.kinds, fault_dfs, strict=True)
    }
    return stacked(Store.fresh(spark, "faults").publish(tables), "fault").drop("geom")


def table_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find null keys, duplicate keys and string length violations in the input tables and layers."""
    registry = Registry.open(spark, folder)
    return union_by_name(
        [faults.length_violations(registry), faults.key_violations(registry)]
    )


def layer_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate feature numbers in the map layers."""
    return faults.layer_key_violations(Registry.open(spark, folder))


def register_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values beyond the registers' limits: everything for which a strict run would refuse to publish."""
    registry = Registry.open(spark, folder)
    hits = find_shape_hits(registry)
    return faults.register_violations(build_registers(registry, hits), hits, registry)


def self_crossing_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Find self-intersecting geometries, whose computed areas are unreliable."""
    return parcels.self_crossing_shapes(Registry.open(spark, folder))


def unregistered_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Find mapped parcels and houses with no record, flagging those that intersect a road corridor."""
    return faults.unregistered_shapes(Registry.open(spark, folder))


def unpayable_takings(spark: SparkSession, folder: str) -> DataFrame:
    """Return takings with a null total and the issues that block their payment."""
    return faults.unpayable_takings(build_registers(Registry.open(spark, folder)))


def owner_id_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely owner for records with a mistyped owner ID."""
    return identity.suggest_owner_ids(Registry.open(spark, folder))


def duplicate_households(spark: SparkSession, folder: str) -> DataFrame:
    """Find households that appear to be registered under multiple owner IDs."""
    return identity.duplicate_households(Registry.open(spark, folder).owners)


def shape_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlapping shapes and the area within the corridor that would be compensated twice."""
    return parcels.shape_overlaps(Registry.open(spark, folder))


def corridor_unmapped_land(spark: SparkSession, folder: str) -> DataFrame:
    """Return the area of each road section not covered by any shape, where new claims may still arise."""
    return roads.unmapped_land(Registry.open(spark, folder))


def resurvey_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each parcel's latest geometry with its previous version."""
    return parcels.resurvey_differences(Registry.open(spark, folder))


def layer_topology_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parcel layers as valid, non-overlapping geometries, along with the repairs applied."""
    return repair.repair_layers(Registry.open(spark, folder))


def traced_field_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the topology of fields digitized from paper maps and compare each with its surveyed geometry."""
    return repair.repair_tracings(
        Registry.open(spark, folder), read_evidence(spark, folder, "field_tracings")
    )
