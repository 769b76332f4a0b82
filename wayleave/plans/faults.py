"""Data quality checks for missing or invalid registry data that blocks payment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from wayleave.functions.geometry import (
    line_is_well_formed,
    outline_is_well_formed,
    whole_area,
)
from wayleave.functions.text import too_long
from wayleave.operators.frames import skew_join, union_by_name
from wayleave.plans.corridor import build_planned_corridor
from wayleave.plans.layers import PARCEL_KEY, current_gids, shape, with_outlines
from wayleave.plans.registers import is_house, taking_group_key
from wayleave.session import materialize
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import PRIMARY_KEYS, LENGTH_LIMITED_FIELDS

# Maximum column lengths, in code points, allowed in the published registers.
REGISTER_LIMITS = {"num": 10, "type_code": 10, "type_name": 10}


def record_faults(registry: Registry) -> DataFrame:
    """Return records with no matching owner, type or current shape. Null columns indicate which lookups failed."""
    enriched_records = match_records(
        registry.records, registry, current_gids(registry).hint("merge")
    )
    return with_outlines(
        enriched_records.where("owner_id IS NULL OR type_code IS NULL OR gid IS NULL"),
        registry,
        "geom",
    )


def match_records(
    records: DataFrame, registry: Registry, shapes: DataFrame
) -> DataFrame:
    """Return each record's kind and num with its matching owner_id, type_code and `shapes` row (null if unmatched)."""
    types = registry.prices.selectExpr(
        "kind", "type_code", "type_code AS recorded_type"
    )
    return (
        records.selectExpr(
            *PARCEL_KEY, "owner_id AS recorded_owner", "type_code AS recorded_type"
        )
        .join(types, ["kind", "recorded_type"], "left")
        .join(
            registry.owners.selectExpr("owner_id", "owner_id AS recorded_owner"),
            "recorded_owner",
            "left",
        )
        .select(*PARCEL_KEY, "owner_id", "type_code")
        .join(shapes, PARCEL_KEY, "left")
    )


def unregistered_shapes(registry: Registry) -> DataFrame:
    """Return current shapes that have no record, flagging those that intersect the corridor."""
    orphans = current_gids(registry).join(registry.records, PARCEL_KEY, "left_anti")
    orphans = materialize(
        with_outlines(
            orphans, registry, "district", whole_area().alias("area"), shape()
        )
    )
    hits = build_planned_corridor(registry).intersect(
        orphans.select("kind", "gid", "shape")
    )
    return (
        orphans.drop("shape")
        .join(
            hits.select("kind", "gid", lit(True).alias("hit")), ["kind", "gid"], "left"
        )
        .select(
            *PARCEL_KEY,
            "gid",
            "district",
            "area",
            col("hit").isNotNull().alias("in_corridor"),
        )
    )


def unpayable_takings(register_rows: DataFrame) -> DataFrame:
    """Return register rows with a null total, with the first failed check as `reason`."""
    reason = expr("""
        CASE WHEN NOT recorded THEN 'no_record'
             WHEN area IS NULL THEN 'no_shape'
             WHEN type_code IS NULL THEN 'unknown_type'
             WHEN price IS NULL THEN 'no_price'
             WHEN kind = 'house' AND floors IS NULL THEN 'no_floors'
             WHEN owner_id IS NULL THEN 'unknown_owner'
             WHEN members IS NULL THEN 'no_members'
             ELSE 'overflow'
        END""")
    return register_rows.where("sum_money IS NULL").select(
        *PARCEL_KEY,
        reason.alias("reason"),
        "recorded_owner",
        "recorded_type",
        "area",
        "area_money",
    )


def register_violations(
    register_rows: DataFrame, hits: DataFrame, registry: Registry
) -> DataFrame:
    """Report values that exceed the registers' column limits, and taken buildings that have no record."""
    has_overflow = expr(
        "members_price IS NULL AND members IS NOT NULL AND area_money IS NOT NULL"
    )
    rules = [
        (name, "too_long", too_long(col(name), limit))
        for name, limit in REGISTER_LIMITS.items()
    ]
    rules.append(("members_price", "int_overflow", has_overflow))
    failed_rules = array(
        *(
            when(is_violated, struct(lit(name), lit(rule)))
            for name, rule, is_violated in rules
        )
    )
    limit_violations = register_rows.select(
        *PARCEL_KEY, inline(array_compact(failed_rules)).alias("column_name", "rule")
    )
    if "house" not in registry.kinds:
        return limit_violations
    buildings = hits.where(is_house()).select("kind", taking_group_key()).distinct()
    unrecorded_buildings = buildings.join(
        registry.only("house").records.select(taking_group_key()).distinct(),
        "lot",
        "left_anti",
    )
    return limit_violations.union(
        unrecorded_buildings.select("kind", "lot", lit("building"), lit("no_record"))
    )


def key_violations(registry: Registry) -> DataFrame:
    """Return table_name, row_key, column_name and rule for each null or duplicate primary key in the input tables."""
    keys = (
        registry.table(table_name).selectExpr(
            f"'{table_name}' AS table_name",
            f"string({key}) AS row_key",
            f"'{key}' AS column_name",
        )
        for table_name, key in PRIMARY_KEYS.items()
    )
    return (
        union_by_name(keys)
        .groupBy("table_name", "row_key", "column_name")
        .count()
        .where("row_key IS NULL OR count > 1")
        .withColumn(
            "rule", when(isnull("row_key"), "null_key").otherwise("repeated_key")
        )
        .drop("count")
    )


def length_violations(registry: Registry) -> DataFrame:
    """Report input strings that exceed their length limit, using the `key_violations` schema plus `bad_value`."""

    def unpivot_string_columns(table_name: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{field.name}', {field.name}, {field.limit}"
            for field in LENGTH_LIMITED_FIELDS[table_name]
        )
        stack_sql = f"stack({len(LENGTH_LIMITED_FIELDS[table_name])}, {stack_args}) AS (column_name, bad_value, most)"
        return registry.table(table_name).selectExpr(
            f"'{table_name}' AS table_name",
            f"string({PRIMARY_KEYS[table_name]}) AS row_key",
            stack_sql,
        )

    violations = union_by_name(map(unpivot_string_columns, PRIMARY_KEYS)).where(
        too_long(col("bad_value"), col("most"))
    )
    return violations.selectExpr(
        "table_name", "row_key", "column_name", "'too_long' AS rule", "bad_value"
    )


def layer_key_violations(registry: Registry) -> DataFrame:
    """Report null and duplicate `num` keys in the four layers, with the distinct geometry count for each."""
    parcels = registry.layers.select(
        *PARCEL_KEY, "gid", when(outline_is_well_formed(), col("geom.polygons"))
    )
    roads = registry.road.select(
        lit("road"), "num", "gid", when(line_is_well_formed(), array("geom.lines"))
    )
    layer_rows = parcels.union(roads).toDF("layer", "num", "gid", "points")
    invalid_keys = (
        layer_rows.groupBy("layer", "num")
        .agg(
            count("*").alias("row_count"),
            F.min("gid").alias("first_gid"),
            F.max("gid").alias("last_gid"),
        )
        .where("row_count > 1 OR num IS NULL")
    )
    rule = when(isnull("num"), "null_key").otherwise("repeated_key")
    return (
        skew_join(layer_rows, invalid_keys, ["layer", "num"])
        .groupBy(*invalid_keys.columns)
        .agg(count_distinct("points").alias("versions"))
        .select(
            "layer",
            "num",
            rule.alias("rule"),
            "row_count",
            "first_gid",
            "last_gid",
            "versions",
        )
    )
