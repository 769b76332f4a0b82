"""A stream's initial snapshot of records and owners, stored so that each micro-batch reads only those it needs."""

from pyspark.sql import DataFrame

from wayleave.plans.layers import PARCEL_KEY
from wayleave.sources.registry import Registry
from wayleave.sources.store import Release

INITIAL_RECORDS_TABLE = "opening_records"
INITIAL_OWNERS_TABLE = "opening_owners"


def build_initial_tables(registry: Registry) -> dict[str, DataFrame]:
    """Return the tables that a stream's first release must contain for the lookups below."""
    return {
        INITIAL_RECORDS_TABLE: registry.records,
        INITIAL_OWNERS_TABLE: registry.owners,
    }


def load_records_for_parcels(
    parcels: DataFrame, registry: Registry, release: Release
) -> Registry:
    """Return the registry with a subset of the initial records that includes at least those for `parcels`."""
    return registry.with_records(
        release.lookup(INITIAL_RECORDS_TABLE, parcels.select(*PARCEL_KEY))
    )


def load_owners_for_records(
    records: DataFrame, registry: Registry, release: Release
) -> Registry:
    """Return the registry with a subset of the initial owners that includes at least those referenced by `records`."""
    return registry.with_tables(
        owners=release.lookup(INITIAL_OWNERS_TABLE, records.select("owner_id"))
    )
