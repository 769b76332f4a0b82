"""Streams that incrementally update faults and balances as owners, records and prices change.

Both streams bootstrap from the input tables. Each micro-batch then processes only the affected
records: those changed directly and those that reference a changed owner or type, as tracked in
the `dependents` table. All rows are looked up by key. Each stream needs its own store, where it
logs the changes it has applied.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from wayleave.functions.geometry import whole_area
from wayleave.jobs.updates import APPLIED_CHANGES, log_changes
from wayleave.operators.frames import skew_join, union_by_name
from wayleave.plans.changes import CHANGE_KEY, ChangedRegistry
from wayleave.plans.corridor import find_shape_hits
from wayleave.plans.faults import match_records
from wayleave.plans.layers import PARCEL_KEY, current_gids, current_shapes
from wayleave.plans.owners import compute_owner_balances
from wayleave.plans.registers import is_house, taking_group_key, with_valuation
from wayleave.session import run_in_parallel, materialize
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import ATTRIBUTE_TABLES, KINDS
from wayleave.sources.store import TOMBSTONE_COL, Release, Store
from wayleave.streaming.feed import Feed
from wayleave.streaming.opening import (
    INITIAL_RECORDS_TABLE,
    build_initial_tables,
    load_owners_for_records,
    load_records_for_parcels,
)


def follow_open_faults(
    registry: Registry, feed: Feed, store: Store
) -> list[StreamingQuery]:
    """Start the stream that maintains `open_faults`: records currently missing an owner, type or shape."""
    is_faulty = expr("no_owner OR no_type OR no_shape")

    def flag_faults(records: DataFrame, state: Registry, release: Release) -> DataFrame:
        return match_records(
            records,
            state,
            release.lookup("mapped_numbers", records.select(*PARCEL_KEY)),
        ).selectExpr(
            *PARCEL_KEY,
            "owner_id IS NULL AS no_owner",
            "type_code IS NULL AS no_type",
            "gid IS NULL AS no_shape"
        )

    def process_batch(release: Release, batch: DataFrame) -> None:
        state, affected_records, tombstones = _apply_change_batch(
            release, registry, batch
        )
        fault_updates = flag_faults(affected_records, state, release).withColumn(
            TOMBSTONE_COL, ~is_faulty
        )
        release.upsert(
            "open_faults", union_by_name([fault_updates, tombstones]), PARCEL_KEY
        )

    if "open_faults" not in store.snapshot():
        with store.release() as bootstrap:
            indexes = {
                "mapped_numbers": current_gids(registry),
                "dependents": _index_records_by_change_key(registry.records),
            }
            bootstrap.replace(build_initial_tables(registry) | indexes)
            bootstrap.replace(
                {
                    "open_faults": flag_faults(
                        registry.records, registry, bootstrap
                    ).where(is_faulty)
                }
            )
    return [feed.deliver(feed.read(), store, "open_faults", process_batch)]


def follow_owner_balances(
    registry: Registry, feed: Feed, store: Store
) -> list[StreamingQuery]:
    """Start the stream that maintains `owner_balances`: takings and amount due per owner.

    Taken areas are computed once during bootstrap; after that, only records in taken lots are reread.
    """

    def lookup_areas(records: DataFrame, release: Release) -> DataFrame:
        return release.lookup("taken_areas", records.select("kind", taking_group_key()))

    def filter_taken_records(records: DataFrame, areas: DataFrame) -> DataFrame:
        taken_lots = areas.select("kind", "lot").distinct()
        return skew_join(
            records.withColumn("lot", taking_group_key()), taken_lots, ["kind", "lot"]
        ).drop("lot")

    def compute_claims(
        records: DataFrame, state: Registry, areas: DataFrame
    ) -> DataFrame:
        claim_inputs = records.selectExpr(
            *PARCEL_KEY,
            "floors",
            "owner_id AS recorded_owner",
            "type_code AS recorded_type"
        )
        return with_valuation(
            claim_inputs.join(areas, PARCEL_KEY, "left"), state
        ).select(*PARCEL_KEY, "owner_id", "sum_money")

    def process_batch(release: Release, batch: DataFrame) -> None:
        state, affected_records, tombstones = _apply_change_batch(
            release, registry, batch
        )
        areas = lookup_areas(affected_records, release)
        previous_claims = release.lookup(
            "claims", union_by_name([affected_records, tombstones]).select(*PARCEL_KEY)
        )
        updated_claims = compute_claims(
            filter_taken_records(affected_records, areas), state, areas
        ).withColumn(TOMBSTONE_COL, lit(False))
        updated_claims = release.upsert(
            "claims", union_by_name([updated_claims, tombstones]), PARCEL_KEY
        )
        affected_owners = previous_claims.join(
            updated_claims, PARCEL_KEY, "left_semi"
        ).unionByName(updated_claims)
        affected_owners = (
            affected_owners.select("owner_id").where("owner_id IS NOT NULL").distinct()
        )
        owner_parcels = _find_referencing_parcels(
            affected_owners.selectExpr("'owner' AS entity", "owner_id AS record_key"),
            release,
        )
        balances = compute_owner_balances(
            skew_join(
                release.lookup("claims", owner_parcels), affected_owners, ["owner_id"]
            )
        )
        balances = affected_owners.join(balances, "owner_id", "left").withColumn(
            TOMBSTONE_COL, isnull("takings")
        )
        release.upsert("owner_balances", balances, ["owner_id"])

    if "owner_balances" not in store.snapshot():
        with store.release() as bootstrap:
            bootstrap.replace({"taken_areas": _get_taken_areas(registry)})
            all_areas = bootstrap.read("taken_areas")
            bootstrap.replace(
                build_initial_tables(registry)
                | {
                    INITIAL_RECORDS_TABLE: filter_taken_records(
                        registry.records, all_areas
                    )
                }
            )
            taken_records = bootstrap.read(INITIAL_RECORDS_TABLE)
            bootstrap.replace(
                {
                    "claims": compute_claims(taken_records, registry, all_areas),
                    "dependents": _index_records_by_change_key(taken_records),
                }
            )
            bootstrap.replace(
                {"owner_balances": compute_owner_balances(bootstrap.read("claims"))}
            )
    return [feed.deliver(feed.read(), store, "owner_balances", process_batch)]


def _get_taken_areas(registry: Registry) -> DataFrame:
    """Return the lot and payable area of every taken shape, whether or not it has a record yet."""
    hits = find_shape_hits(registry)
    footprints = current_shapes(
        registry.only("house"), whole_area().alias("area")
    ).select(*PARCEL_KEY, taking_group_key(), "area")
    taken_houses = skew_join(
        footprints,
        hits.where(is_house()).select(taking_group_key()).distinct(),
        ["lot"],
    )
    return (
        hits.where(~is_house())
        .select(*PARCEL_KEY, taking_group_key(), "area")
        .unionByName(taken_houses)
    )


def _index_records_by_change_key(records: DataFrame) -> DataFrame:
    """Build a reverse index from owner and type change keys to the records that reference them."""
    unpivot_expr = "stack(2, 'owner', owner_id, concat(kind, '_type'), type_code) AS (entity, record_key)"
    return records.selectExpr(unpivot_expr, *PARCEL_KEY).where("record_key IS NOT NULL")


def _find_referencing_parcels(change_keys: DataFrame, release: Release) -> DataFrame:
    """Return parcels whose records have ever referenced an owner or type in the distinct `change_keys`."""
    return skew_join(
        release.lookup("dependents", change_keys), change_keys, CHANGE_KEY
    ).select(*PARCEL_KEY)


def _apply_change_batch(
    release: Release, registry: Registry, batch: DataFrame
) -> tuple[Registry, DataFrame, DataFrame]:
    """Write a micro-batch to the change log and find the affected records.

    Returns a registry with up-to-date owners and prices for those records, the current version of
    the records, and tombstones for the records that the batch deletes.
    """

    def apply_logged_changes(
        base_registry: Registry, change_keys: DataFrame
    ) -> Registry:
        return ChangedRegistry.of(
            base_registry,
            release.lookup(APPLIED_CHANGES, change_keys),
            ATTRIBUTE_TABLES,
        )

    new_changes = log_changes(release, batch)
    is_record = col("entity").isin(*KINDS)
    record_changes = new_changes.where(is_record).withColumnsRenamed(
        dict(zip(CHANGE_KEY, PARCEL_KEY))
    )
    parcel_keys = record_changes.select(*PARCEL_KEY).union(
        _find_referencing_parcels(
            new_changes.where(~is_record).select(*CHANGE_KEY), release
        )
    )
    records = apply_logged_changes(
        load_records_for_parcels(parcel_keys, registry, release),
        parcel_keys.toDF(*CHANGE_KEY),
    ).records
    affected_records, _ = run_in_parallel(
        release.spark,
        partial(materialize, records.join(parcel_keys, PARCEL_KEY, "left_semi")),
        partial(
            release.append, "dependents", _index_records_by_change_key(record_changes)
        ),
    )
    state = apply_logged_changes(
        load_owners_for_records(affected_records, registry, release),
        _index_records_by_change_key(affected_records).select(*CHANGE_KEY),
    )
    return (
        state,
        affected_records,
        record_changes.where("op = 'delete'").select(
            *PARCEL_KEY, lit(True).alias(TOMBSTONE_COL)
        ),
    )
