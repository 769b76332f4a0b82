"""Batch queries over the change feed: validation, merges, history and compensation impact."""

from pyspark.sql import DataFrame, SparkSession

from wayleave.jobs import updates
from wayleave.jobs.compensation import publish_registers
from wayleave.plans import changes, history
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import ATTRIBUTE_TABLES
from wayleave.sources.store import Store


def change_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all key, length and integer constraint violations in the change feed."""
    return changes.change_violations(Registry.open(spark, folder).changes)


def registry_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seven attribute tables, merge the change feed into them, and return the stored rows."""
    registry = Registry.open(spark, folder)
    store = Store.fresh(spark, "merge")
    store.publish(
        {table.name: registry.table(table.name) for table in ATTRIBUTE_TABLES}
    )
    updates.merge_changes(registry.changes, store)
    return updates.get_merged_rows(store.snapshot())


def ownership_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the dated ownership history of each field, pond and house."""
    periods = history.ownership_history(Registry.open(spark, folder))
    return (
        Store.fresh(spark, "history")
        .publish({"ownership_history": periods})
        .read("ownership_history")
    )


def register_at_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Build the registers from owners, records, prices and roads as of the legal cut-off date."""
    return history.registers_at(Registry.open(spark, folder)).select(
        "kind",
        "num",
        "owner_id",
        "type_code",
        "price",
        "area",
        "area_money",
        "members_price",
        "sum_money",
    )


def register_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the registers, refresh them after owner, record and price changes, and return the delta."""
    registry = Registry.open(spark, folder)
    store = Store.fresh(spark, "refresh")
    publish_registers(registry, store)
    return updates.refresh_registers(
        changes.apply_changes(registry, ATTRIBUTE_TABLES), store
    )


def road_revision_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return the takings added, released or resized by the revised road design."""
    return history.road_revision_delta(Registry.open(spark, folder))


def owner_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each owner's additional payment or clawback due to changes since the cut-off date."""
    return history.owner_adjustments(Registry.open(spark, folder))
