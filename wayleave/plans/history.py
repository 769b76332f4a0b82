"""Ownership history, point-in-time registers and the impact of later changes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    lit,
    unix_micros,
    when,
)

from wayleave.functions.money import sum_or_zero
from wayleave.operators.frames import skew_join, union_by_name
from wayleave.operators.ordering import SlicedWindow, lead, lag, running_sum
from wayleave.plans.changes import apply_changes, valid_changes
from wayleave.plans.corridor import build_corridor, find_shape_hits
from wayleave.plans.layers import PARCEL_KEY, usable_roads
from wayleave.plans.registers import with_price, build_registers, compute_takings
from wayleave.session import materialize
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import RECORD_TABLES, ROAD_SECTIONS

LEGAL_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)
MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000
MIN_BURST_SIZE = 3
# Minimum difference to report, in square metres or currency units.
_CHANGE_THRESHOLD = 0.01


def record_changes(changes: DataFrame) -> DataFrame:
    """Return valid record changes: change_id, kind, num, changed_at, op and the new owner_id."""
    return valid_changes(changes, tuple(RECORD_TABLES.values())).selectExpr(
        "change_id",
        "entity AS kind",
        "record_key AS num",
        "changed_at",
        "op",
        "owner_id",
    )


def ownership_history(registry: Registry) -> DataFrame:
    """Build an SCD Type 2 history with one row per record and continuous ownership period. Open bounds are null."""
    events = materialize(
        record_changes(registry.changes)
        .groupBy(*PARCEL_KEY, col("changed_at").alias("valid_from"))
        .agg(
            expr("max_by(struct(op != 'delete' AS held, owner_id), change_id) AS state")
        )
    )
    changed_keys = events.select(*PARCEL_KEY, lit(True).alias("changed")).distinct()
    initial_states = registry.records.selectExpr(
        *PARCEL_KEY, "struct(true AS held, owner_id) AS state"
    )
    initial_states = initial_states.join(changed_keys, PARCEL_KEY, "left")

    window = SlicedWindow(PARCEL_KEY, ["valid_from"])
    timeline = window.slice(
        union_by_name([events, initial_states.where("changed").drop("changed")])
    )
    transitions = window.apply(timeline, before=lag(col("state"))).where(
        "NOT state <=> before"
    )
    periods = window.apply(
        materialize(transitions),
        valid_to=lead(col("valid_from")),
        version=running_sum(expr("int(state.held)")),
    )
    return (
        union_by_name(
            [
                periods,
                initial_states.where("changed IS NULL").withColumn("version", lit(1)),
            ]
        )
        .where("state.held")
        .selectExpr(
            *PARCEL_KEY,
            "int(version) AS version",
            "state.owner_id",
            "valid_from",
            "valid_to",
        )
    )


def change_bursts(changes: DataFrame) -> DataFrame:
    """Find bursts of three or more distinct `record_changes` to one record, with gaps of at most one day.

    Changes on the same calendar day always share a burst, so sessionization runs on one row per
    record and day, regardless of how often the record changes.
    """
    changes_with_day = changes.withColumn(
        "day", floor(unix_micros("changed_at") / MICROS_PER_DAY)
    )
    day_window = Window.partitionBy(*PARCEL_KEY).orderBy("day")
    gap_micros = unix_micros("first_at") - F.lag(unix_micros("last_at")).over(
        day_window
    )
    daily_burst_ids = (
        changes_with_day.groupBy(*PARCEL_KEY, "day")
        .agg(
            F.min("changed_at").alias("first_at"), F.max("changed_at").alias("last_at")
        )
        .withColumn("opens", gap_micros > MICROS_PER_DAY)
        .select(*PARCEL_KEY, "day", count_if("opens").over(day_window).alias("burst"))
    )
    return (
        skew_join(changes_with_day, daily_burst_ids, [*PARCEL_KEY, "day"])
        .groupBy(*PARCEL_KEY, "burst")
        .agg(
            F.min("changed_at").alias("first_at"),
            F.max("changed_at").alias("last_at"),
            count("*").alias("change_count"),
            count_distinct("owner_id").alias("owners"),
        )
        .where(col("change_count") >= MIN_BURST_SIZE)
        .drop("burst")
    )


def registers_at(registry: Registry, cutoff: datetime = LEGAL_CUTOFF) -> DataFrame:
    """Build the registers with all changes effective before `cutoff` applied, including late-arriving ones."""
    return build_registers(apply_changes(registry, before=cutoff))


def road_revision_delta(registry: Registry) -> DataFrame:
    """Return the takings added, released or resized by road changes in the change feed."""
    hits = _hits_by_plan(
        registry, old=registry, new=apply_changes(registry, [ROAD_SECTIONS])
    )
    plan_aggregations = (
        expr(f"max({name}) FILTER (WHERE plan = '{plan}') AS {plan}_{name}")
        for name in ("area", "area_money")
        for plan in ("old", "new")
    )
    effect = expr(f"""
        CASE WHEN NOT in_old THEN 'added'
             WHEN NOT in_new THEN 'released'
             WHEN abs(new_area - old_area) >= {_CHANGE_THRESHOLD}D THEN 'resized'
        END""")
    return (
        with_price(compute_takings(registry, hits, ["plan"]), registry.prices)
        .groupBy(*PARCEL_KEY)
        .agg(
            expr("bool_or(plan = 'old') AS in_old"),
            expr("bool_or(plan = 'new') AS in_new"),
            *plan_aggregations,
        )
        .select(
            *PARCEL_KEY,
            effect.alias("effect"),
            "old_area",
            "new_area",
            "old_area_money",
            "new_area_money",
        )
        .where("effect IS NOT NULL")
    )


def owner_adjustments(registry: Registry, cutoff: datetime = LEGAL_CUTOFF) -> DataFrame:
    """Return owners whose amount due after all changes differs from the amount due at `cutoff`."""
    snapshots = {
        "cutoff": apply_changes(registry, before=cutoff),
        "final": apply_changes(registry),
    }
    hits = _hits_by_plan(registry, **snapshots)
    amounts = (
        build_registers(snapshot, hits.where(col("plan") == name)).selectExpr(
            "owner_id", f"sum_money AS {name}_money"
        )
        for name, snapshot in snapshots.items()
    )
    return (
        union_by_name(amounts)
        .where("owner_id IS NOT NULL")
        .groupBy("owner_id")
        .agg(
            *(sum_or_zero(f"{name}_money").alias(f"{name}_money") for name in snapshots)
        )
        .withColumn("adjustment", col("final_money") - col("cutoff_money"))
        .where(F.abs("adjustment") >= _CHANGE_THRESHOLD)
        .withColumn(
            "direction", when(col("adjustment") > 0, "top_up").otherwise("reclaim")
        )
    )


def _hits_by_plan(registry: Registry, **snapshots: Registry) -> DataFrame:
    """Find shape hits for several road plans, keyed by `plan`, in a single pass over the layers."""
    roads = union_by_name(
        usable_roads(snapshot.road).withColumn("plan", lit(name))
        for name, snapshot in snapshots.items()
    )
    return find_shape_hits(registry, build_corridor(roads, ["plan"]))
