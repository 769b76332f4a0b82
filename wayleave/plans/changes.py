"""Validate and apply the change feed of inserts, updates and deletes entered by clerks.

Inserts and updates contain the full new row. Only the latest valid change per entity and key is
applied, ordered by `changed_at` and then `change_id`, regardless of arrival order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from wayleave.functions.text import trim_excess_padding, parse_int, too_long
from wayleave.operators.ordering import latest_per_group
from wayleave.session import materialize
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import (
    CHANGEABLE_TABLES,
    OWNERS,
    PRICE_TABLES,
    RECORD_TABLES,
    ROAD_SECTIONS,
    Field,
    TableSpec,
)

CHANGE_KEY = ["entity", "record_key"]
CHANGE_ORDER = ["changed_at", "change_id"]
MAX_BROADCAST_PRICES = 100_000
_UPSERT_OPS = ("insert", "update")
_OPS = (*_UPSERT_OPS, "delete")
_VALUE_FIELDS = tuple(
    dict.fromkeys(field for table in CHANGEABLE_TABLES for field in table.values)
)


def rule_violations() -> Column:
    """Return a change's violations as an array of (column_name, rule, bad_value), empty if the change is valid."""
    checks = (
        struct(
            lit(name).alias("column_name"),
            rule.alias("rule"),
            expr(f"string({name}) AS bad_value"),
        )
        for name, rule in _violated_rule_by_column().items()
    )
    return F.filter(array(*checks), lambda check: check.rule.isNotNull())


def change_violations(changes: DataFrame) -> DataFrame:
    """Return one row per change and column that fails validation, deduplicating redelivered changes."""
    return changes.select("change_id", inline(rule_violations())).distinct()


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the raw changes that fail validation, with their violations in `reasons`."""
    return (
        changes.where(~_is_valid())
        .dropDuplicates(["change_id"])
        .withColumn("reasons", rule_violations())
    )


def valid_changes(
    changes: DataFrame, tables: Sequence[TableSpec] = CHANGEABLE_TABLES
) -> DataFrame:
    """Return the valid changes to `tables`, cast to their target types. Redelivered changes are not deduplicated."""
    return cast_changes(
        changes.where(
            col("entity").isin([table.entity for table in tables]) & _is_valid()
        )
    )


def cast_changes(changes: DataFrame) -> DataFrame:
    """Trim excess string padding, parse integers, and null out fields that do not apply to the entity and op."""

    def cast_field(field: Field) -> Column:
        raw_value = col(field.name)
        if field.sql_type == "int":
            return parse_int(raw_value)
        return trim_excess_padding(raw_value, field.limit) if field.limit else raw_value

    typed_cols = {
        field.name: when(_writes_field(field), cast_field(field))
        for field in _VALUE_FIELDS
    }
    return changes.withColumns(
        {
            "record_key": trim_excess_padding(col("record_key"), _max_key_length()),
            **typed_cols,
        }
    )


def get_latest_changes(valid_df: DataFrame) -> DataFrame:
    """Return the latest change for each entity and key."""
    return latest_per_group(valid_df, CHANGE_KEY, CHANGE_ORDER)


def filter_newer_changes(
    latest_changes: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Keep changes that are newer than the one already applied to their key, or whose key has no applied change."""
    applied_versions = applied_changes.select(
        *CHANGE_KEY, struct(*CHANGE_ORDER).alias("standing")
    )
    is_newer = col("standing").isNull() | (struct(*CHANGE_ORDER) > col("standing"))
    return (
        latest_changes.join(applied_versions, CHANGE_KEY, "left")
        .where(is_newer)
        .drop("standing")
    )


def get_table_changes(
    table: TableSpec, changes: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return the typed changes to one table, using that table's column names."""
    table_changes = changes.where(f"entity = '{table.entity}'")
    return table_changes.select(
        col("record_key").alias(table.key.name), *table.columns[1:], *extra_cols
    )


@dataclass(frozen=True, kw_only=True)
class ChangedRegistry(Registry):
    """A registry with the latest change per key (`last`) applied as an upsert or delete."""

    last: DataFrame
    changed: Sequence[TableSpec]

    @classmethod
    def of(
        cls,
        base: Registry,
        latest_changes: DataFrame,
        changed_tables: Sequence[TableSpec],
    ) -> "ChangedRegistry":
        """Build a registry from the source tables of `base`, applying `latest_changes` to `changed_tables`."""
        layer_args = base.layers_are_clean, base.layer_checks, base.layer_resurveys
        return cls(
            base.spark,
            base.table,
            base.kinds,
            *layer_args,
            last=latest_changes,
            changed=changed_tables,
        )

    @cached_property
    def owners(self) -> DataFrame:
        return self._applied(super().owners, [OWNERS], ["owner_id"])

    @cached_property
    def road(self) -> DataFrame:
        return self._applied(super().road, [ROAD_SECTIONS], ["num"])

    @cached_property
    def records(self) -> DataFrame:
        return self._applied(
            super().records,
            [RECORD_TABLES[kind] for kind in self.kinds],
            ["kind", "num"],
        )

    @cached_property
    def prices(self) -> DataFrame:
        """Return the updated prices, with a broadcast hint if the row count is small enough.

        Spark estimates updated price lists to be as large as the feed and would otherwise shuffle every table joined to them.
        """
        prices = self._applied(
            super().prices,
            [PRICE_TABLES[kind] for kind in self.kinds],
            ["kind", "type_code"],
        )
        prices = materialize(prices)
        return broadcast(prices) if prices.count() <= MAX_BROADCAST_PRICES else prices

    def _applied(
        self, target_df: DataFrame, tables: list[TableSpec], merge_keys: list[str]
    ) -> DataFrame:
        entities = [table.entity for table in tables if table in self.changed]
        if not entities:
            return target_df
        source_exprs = {
            merge_keys[-1]: "record_key",
            "kind": "substring_index(entity, '_', 1)",
            "gid": "bigint(NULL)",
        }
        select_exprs = (
            f"{source_exprs.get(name, name)} AS {name}" for name in target_df.columns
        )
        changes = self.last.where(col("entity").isin(entities)).selectExpr(
            *select_exprs, "op"
        )
        return target_df.join(changes, merge_keys, "left_anti").unionByName(
            changes.where("op != 'delete'").drop("op")
        )


def apply_changes(
    registry: Registry,
    tables: Sequence[TableSpec] = CHANGEABLE_TABLES,
    before: datetime | None = None,
) -> Registry:
    """Return the registry with its feed's valid changes to `tables` applied, optionally only those earlier than `before`."""
    valid_df = valid_changes(registry.changes, tables)
    if before is not None:
        valid_df = valid_df.where(col("changed_at") < lit(before))
    return ChangedRegistry.of(
        registry, materialize(get_latest_changes(valid_df)), tables
    )


def _is_valid() -> Column:
    return coalesce(*_violated_rule_by_column().values()).isNull()


def _violated_rule_by_column() -> dict[str, Column]:
    """Map each validated column to an expression giving the name of the rule it violates, or null."""

    def check_required(name: str) -> Column:
        return when(isnull(name), "missing")

    rules = {
        "entity": check_required("entity").when(_max_key_length().isNull(), "unknown"),
        "op": check_required("op").when(expr(f"op NOT IN {_OPS}"), "unknown"),
        "changed_at": check_required("changed_at"),
        "record_key": check_required("record_key").when(
            too_long(col("record_key"), _max_key_length()), "too_long"
        ),
    }
    for field in _VALUE_FIELDS:
        raw_value = col(field.name)
        if field.sql_type == "int":
            rules[field.name] = when(
                _writes_field(field)
                & raw_value.isNotNull()
                & parse_int(raw_value).isNull(),
                "not_int",
            )
        elif field.limit:
            rules[field.name] = when(
                _writes_field(field) & too_long(raw_value, field.limit), "too_long"
            )
    return rules


def _max_key_length() -> Column:
    when_clauses = " ".join(
        f"WHEN '{table.entity}' THEN {table.key.limit}" for table in CHANGEABLE_TABLES
    )
    return expr(f"CASE entity {when_clauses} END")


def _writes_field(field: Field) -> Column:
    entities = ", ".join(
        f"'{table.entity}'" for table in CHANGEABLE_TABLES if field in table.values
    )
    return expr(f"entity IN ({entities}) AND op IN {_UPSERT_OPS}")
