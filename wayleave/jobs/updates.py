"""Apply the change feed to stored tables and refresh published registers."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from wayleave.jobs.compensation import (
    compensate_all,
    fault_table,
    register_table,
    revalue,
    stacked,
    stored_hits,
    write_findings,
    write_totals,
)
from wayleave.operators.frames import union_by_name
from wayleave.plans.changes import (
    CHANGE_KEY,
    apply_changes,
    get_table_changes,
    invalid_changes,
    get_latest_changes,
    filter_newer_changes,
    valid_changes,
)
from wayleave.plans.layers import with_validated_layers
from wayleave.plans.registers import register_columns
from wayleave.session import run_in_parallel
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import ATTRIBUTE_TABLES, KINDS, PRICE_TABLES
from wayleave.sources.store import TOMBSTONE_COL, Release, Snapshot, Store

APPLIED_CHANGES = "applied_changes"
_DERIVED_COLUMNS = ("area", "area_money", "members_price", "sum_money")
_MERGE_VALUE_COLUMNS = [
    "owner_id",
    "type_code",
    "floors",
    "owner_name",
    "members",
    "phone",
    "address",
    "price",
    "type_name",
]


class _SimulatedFailure(Exception):
    """Raised inside a job to simulate a failure."""


def log_changes(release: Release, changes: DataFrame) -> DataFrame:
    """Log and return the attribute table changes that supersede those already applied.

    Deletes stay in the log as tombstones, so a late-arriving older update can't restore a deleted row.
    """
    latest_df = get_latest_changes(valid_changes(changes, ATTRIBUTE_TABLES)).drop(
        "received_at", "route", "width", "geom"
    )
    if APPLIED_CHANGES in release:
        latest_df = filter_newer_changes(
            latest_df, release.lookup(APPLIED_CHANGES, latest_df.select(*CHANGE_KEY))
        )
    return release.upsert(APPLIED_CHANGES, latest_df, CHANGE_KEY)


def merge_changes(changes: DataFrame, store: Store) -> None:
    """Merge changes into the seven stored attribute tables in one release, quarantining invalid changes."""
    with store.release() as release:
        release.require(*(table.name for table in ATTRIBUTE_TABLES))
        quarantine = partial(
            release.upsert, "change_quarantine", invalid_changes(changes), ["change_id"]
        )
        new_changes_df, _ = run_in_parallel(
            store.spark, partial(log_changes, release, changes), quarantine
        )
        is_deleted = (col("op") == "delete").alias(TOMBSTONE_COL)
        merges = (
            partial(
                release.upsert,
                t.name,
                get_table_changes(t, new_changes_df, is_deleted),
                [t.key.name],
            )
            for t in ATTRIBUTE_TABLES
        )
        run_in_parallel(store.spark, *merges)


def get_merged_rows(snapshot: Snapshot) -> DataFrame:
    """Return the rows of all seven tables in change feed format, each with its last applied change ID, if any."""
    rows_df = union_by_name(
        snapshot.read(t.name).selectExpr(
            f"'{t.entity}' AS entity", f"{t.key.name} AS record_key", *t.columns[1:]
        )
        for t in ATTRIBUTE_TABLES
    )
    applied_df = snapshot.read(APPLIED_CHANGES).select(*CHANGE_KEY, "change_id")
    return rows_df.join(applied_df, CHANGE_KEY, "left").select(
        *CHANGE_KEY, *_MERGE_VALUE_COLUMNS, "change_id"
    )


def refresh_registers(registry: Registry, store: Store) -> DataFrame:
    """Revalue the published takings using the registry's owners, records and prices.

    Parcel intersections are not recomputed, and only changed rows are written. Reports, violations
    and faults published with a register are refreshed too. Returns the diff, which is also stored as
    `<kind>_refresh`.
    """
    with store.release() as release:
        run_in_parallel(
            store.spark,
            *(
                partial(_refresh_register, release, registry, kind)
                for kind in registry.kinds
            ),
        )
        if "totals_report" in release:
            write_totals(release, registry)
    diff_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for name in ("owner_id", "sum_money")
        for side in ("old", "new")
    )
    return stacked(release, "refresh", registry.kinds).selectExpr(
        "kind", "num", "action", *diff_exprs
    )


def run_recovery_drill(registry: Registry, store: Store) -> DataFrame:
    """Run a recovery drill: publish, fail partway through republishing at the feed's new prices, and restart.

    The failure is injected after the field job has finished and the pond job has written but not published.
    Price changes don't affect geometry, so the second run revalues the stored takings.
    Returns each register's totals as visible to readers after the first run, the failure and the restart.
    """

    def inject_failure(_: Release) -> None:
        raise _SimulatedFailure

    registry = with_validated_layers(registry)
    compensate_all(registry, store, run_id="list prices")
    snapshots = {"first": store.snapshot()}

    repriced = apply_changes(registry, tuple(PRICE_TABLES.values()))
    job = partial(revalue, repriced, store, run_id="new prices")
    with suppress(_SimulatedFailure):
        for kind in KINDS:
            job(kind, approve=inject_failure if kind == "pond" else None)
    snapshots["stopped"] = store.snapshot()

    run_in_parallel(store.spark, *(partial(job, kind) for kind in KINDS))
    snapshots["restarted"] = store.snapshot()
    return union_by_name(
        snapshot.read(f"{kind}_all").selectExpr(
            f"'{phase}' AS moment",
            f"'{kind}' AS kind",
            "count(*) AS row_count",
            "count(sum_money) AS priced_rows",
            "sum(sum_money) AS sum_money",
        )
        for phase, snapshot in snapshots.items()
        for kind in KINDS
    )


def _refresh_register(release: Release, registry: Registry, kind: str) -> None:
    old_df = release.read(f"{kind}_all")
    new_df = register_table(registry, kind, stored_hits(release, kind))
    has_changed = " OR ".join(
        f"NOT old.{name} <=> new.{name}"
        for name in register_columns(kind)
        if name not in _DERIVED_COLUMNS
    )
    action = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    diff_df = (
        old_df.select("num", struct(*register_columns(kind)).alias("old"))
        .join(new_df.select("num", struct("*").alias("new")), "num", "full")
        .where(has_changed)
    )
    release.replace({f"{kind}_refresh": diff_df.withColumn("action", action)})
    value_exprs = (f"new.{name}" for name in new_df.columns if name != "num")
    updates_df = release.read(f"{kind}_refresh").selectExpr(
        "num", *value_exprs, f"new IS NULL AS {TOMBSTONE_COL}"
    )
    release.upsert(f"{kind}_all", updates_df, ["num"])
    if f"{kind}_report" in release:
        write_findings(release, registry, kind)
        release.replace({f"{kind}_fault": fault_table(registry, kind)})
