"""Queries that replay an input table through a streaming job and return its final output table."""

from pyspark.sql import DataFrame, SparkSession

from wayleave.sources.registry import Registry
from wayleave.sources.store import Store
from wayleave.streaming import accounts, changes, takings
from wayleave.streaming.feed import Feed, finish


def stream_registry_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest change for each changed row, handling late and duplicate events."""
    _, feed, store = _set_up_replay(spark, folder, "registry_changes", "received_at")
    finish(changes.start_registry_state_stream(feed, store))
    return store.read("registry_state").select(
        "entity", "record_key", "change_id", "changed_at", "op", "change_count"
    )


def stream_change_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and late-arriving changes per day and entity."""
    _, feed, store = _set_up_replay(spark, folder, "registry_changes", "received_at")
    finish(changes.start_change_activity_stream(feed, store))
    return store.read("change_activity")


def stream_change_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find parcels and houses edited or transferred several times in quick succession."""
    _, feed, store = _set_up_replay(spark, folder, "registry_changes", "received_at")
    finish(changes.start_change_bursts_stream(feed, store))
    return store.read("change_bursts")


def stream_open_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open faults after applying the change feed to records, owners and price lists."""
    registry, feed, store = _set_up_replay(
        spark, folder, "registry_changes", "received_at"
    )
    finish(accounts.follow_open_faults(registry, feed, store))
    return store.read("open_faults")


def stream_owner_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amount due to each owner after applying ownership, household size and price changes."""
    registry, feed, store = _set_up_replay(
        spark, folder, "registry_changes", "received_at"
    )
    finish(accounts.follow_owner_balances(registry, feed, store))
    return store.read("owner_balances")


def stream_field_takings(spark: SparkSession, folder: str) -> DataFrame:
    """Value field geometries as they arrive, keeping the result for the latest version of each."""
    registry, feed, store = _set_up_replay(spark, folder, "field_geom", "gid")
    finish(takings.follow_field_outlines(registry, feed, store))
    return store.read("field_takings")


def stream_road_takings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute takings as road sections are released, without double-counting where sections overlap."""
    registry, feed, store = _set_up_replay(spark, folder, "road", "gid")
    finish(takings.follow_road_releases(registry, feed, store))
    return store.read("road_takings")


def _set_up_replay(
    spark: SparkSession, folder: str, table: str, arrival: str
) -> tuple[Registry, Feed, Store]:
    registry = Registry.open(spark, folder)
    return registry, Feed.replay(registry, table, arrival), Store.fresh(spark, "stream")
