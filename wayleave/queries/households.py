"""Queries for the road plan's impact on each household."""

from pyspark.sql import DataFrame, SparkSession

from wayleave.plans import farms, owners, resettlement
from wayleave.plans.registers import build_registers
from wayleave.sources.registry import Registry
from wayleave.sources.store import Store


def owner_amounts_due(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amount due per owner, counting each taking once. Use this for payments, not `owner_totals`."""
    registry = Registry.open(spark, folder)
    return owners.amounts_due(build_registers(registry), registry.owners)


def owner_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each affected owner's itemised statement as nested records, one per page."""
    pages = owners.build_owner_statements(build_registers(Registry.open(spark, folder)))
    return (
        Store.fresh(spark, "statements")
        .publish({"statements": pages})
        .read("statements")
    )


def top_owners_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest claimants in each district."""
    return owners.top_owners_by_district(build_registers(Registry.open(spark, folder)))


def owner_farmland_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of farmland each household loses and the area per person."""
    return farms.farmland_loss(Registry.open(spark, folder))


def displaced_households(spark: SparkSession, folder: str) -> DataFrame:
    """Find households that lose all of their houses."""
    houses = Registry.open(spark, folder).only("house")
    return owners.displaced_households(houses, build_registers(houses))


def resettlement_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster displaced households by location into sites of about fifty households."""
    return resettlement.resettlement_sites(Registry.open(spark, folder))


def owner_taken_land(spark: SparkSession, folder: str) -> DataFrame:
    """Dissolve each owner's taken land into contiguous areas for conveyance."""
    return farms.taken_land(Registry.open(spark, folder))


def contiguous_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Group each owner's adjacent fields into farm holdings, with the area taken from each."""
    return farms.contiguous_holdings(Registry.open(spark, folder))


def neighbour_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Find unaffected fields adjacent to a taken field, so their owners can be invited to the boundary marking."""
    return farms.neighbour_notices(Registry.open(spark, folder))


def field_access_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Count the field boundaries between each field and the new roads."""
    return farms.access_hops(Registry.open(spark, folder))
