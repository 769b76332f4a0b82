"""Validate the inputs and load them into stored tables, quarantining rejected rows."""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from wayleave.operators.frames import skew_join, union_by_name
from wayleave.plans.changes import (
    CHANGE_KEY,
    rule_violations,
    get_table_changes,
    cast_changes,
)
from wayleave.plans.faults import key_violations
from wayleave.plans.layers import rejected_outlines, rejected_roads, usable_roads
from wayleave.session import run_in_parallel, materialize
from wayleave.sources.registry import CLEAN_LAYERS_KEY, Registry, table_path
from wayleave.sources.schemas import ATTRIBUTE_TABLES, PRIMARY_KEYS, KINDS, SCHEMAS
from wayleave.sources.store import Snapshot, Store


class InputError(ValueError):
    """An input table is missing, does not match its declared schema, or violates a key constraint."""


class TableExistsError(RuntimeError):
    """A load tried to create a table that is already published."""


def validate_inputs(spark: SparkSession, folder: str) -> None:
    """Validate the input tables' schemas and then their keys; raise `InputError` listing every problem found."""
    checks = (
        partial(_find_schema_mismatches, spark, folder, name) for name in PRIMARY_KEYS
    )
    errors = [
        error for mismatches in run_in_parallel(spark, *checks) for error in mismatches
    ]
    if not errors:
        counts = (
            key_violations(Registry.open(spark, folder))
            .groupBy("table_name", "rule")
            .count()
            .collect()
        )
        errors = [f"{table}: {count} x {rule}" for table, rule, count in sorted(counts)]
    if errors:
        raise InputError("; ".join(errors))


def load_registry(registry: Registry, store: Store) -> DataFrame:
    """Create the seven attribute tables from their source rows, followed by the change feed's inserts.

    Rows that fail validation or duplicate an earlier valid row's key go to `registry_quarantine`.
    Returns the input, invalid, duplicate and loaded row counts for each table.
    """
    with store.release() as release:
        if existing := [
            table.name for table in ATTRIBUTE_TABLES if table.name in release
        ]:
            raise TableExistsError(
                f"Already in {store.folder.path}: {', '.join(existing)}"
            )
        candidates = materialize(_build_load_candidates(registry))
        valid = cast_changes(candidates.where("size(reasons) = 0"))
        key_stats = valid.groupBy(*CHANGE_KEY).agg(
            F.min("turn").alias("winner"), F.count("*").alias("claims")
        )
        duplicate_ids = (
            skew_join(valid, key_stats.where("claims > 1"), CHANGE_KEY)
            .where("turn != winner")
            .select("turn")
        )
        duplicates = candidates.join(duplicate_ids, "turn", "left_semi").withColumn(
            "status", lit("duplicate")
        )
        invalid = candidates.where("size(reasons) > 0").withColumn(
            "status", lit("invalid")
        )
        release.replace({"registry_quarantine": invalid.unionByName(duplicates)})
        accepted = valid.join(
            release.read("registry_quarantine").select("turn"), "turn", "left_anti"
        )
        release.replace(
            {
                table.name: get_table_changes(table, accepted)
                for table in ATTRIBUTE_TABLES
            }
        )
    return _load_counts(candidates, store.snapshot())


def load_layers(registry: Registry, store: Store) -> None:
    """Overwrite the four layers with their current shapes and usable roads, and quarantine the other rows."""
    with store.release() as release:
        release.replace(
            {
                "road": usable_roads(registry.road),
                "road_quarantine": rejected_roads(registry.road),
                "outline_quarantine": rejected_outlines(registry),
            }
        )
        accepted = registry.layers.join(
            release.read("outline_quarantine"), ["kind", "gid"], "left_anti"
        )
        release.replace(
            {
                f"{kind}_geom": accepted.where(col("kind") == kind).drop("kind")
                for kind in registry.kinds
            }
        )
        release.notes[CLEAN_LAYERS_KEY] = True


def get_layer_load_status(snapshot: Snapshot) -> DataFrame:
    """Return the layer, gid, num and status of every row processed by `load_layers`."""
    exprs_by_table = {f"{kind}_geom": (f"'{kind}'", "'loaded'") for kind in KINDS}
    exprs_by_table["road"] = ("'road'", "'loaded'")
    exprs_by_table["outline_quarantine"] = ("kind", "status")
    exprs_by_table["road_quarantine"] = ("'road'", "status")
    return union_by_name(
        snapshot.read(table).selectExpr(
            f"{layer} AS layer", "gid", "num", f"{status} AS status"
        )
        for table, (layer, status) in exprs_by_table.items()
    )


def _build_load_candidates(registry: Registry) -> DataFrame:
    """Union source rows and deduplicated inserts in the feed's schema, adding violations and a `turn` sort key."""
    source_dfs = (
        registry.table(table.name).selectExpr(
            f"'{table.entity}' AS entity",
            "'insert' AS op",
            "timestamp_seconds(0) AS changed_at",
            f"{table.key.name} AS record_key",
            *(f"string({field.name}) AS {field.name}" for field in table.values),
        )
        for table in ATTRIBUTE_TABLES
    )
    entities = [table.entity for table in ATTRIBUTE_TABLES]
    inserts = registry.changes.where(
        (col("op") == "insert") & col("entity").isin(entities)
    )
    candidates = union_by_name([inserts.dropDuplicates(["change_id"]), *source_dfs])
    # Source rows take precedence: their change_id is null, and nulls sort first.
    sort_key = struct(
        "change_id", "record_key", monotonically_increasing_id().alias("row")
    )
    return candidates.withColumns({"reasons": rule_violations(), "turn": sort_key})


def _load_counts(candidates: DataFrame, snapshot: Snapshot) -> DataFrame:
    status_dfs = [
        candidates.selectExpr("entity", "'offered' AS status"),
        snapshot.read("registry_quarantine").select("entity", "status"),
        *(
            snapshot.read(t.name).selectExpr(
                f"'{t.entity}' AS entity", "'loaded' AS status"
            )
            for t in ATTRIBUTE_TABLES
        ),
    ]
    counts = (
        union_by_name(status_dfs)
        .groupBy("entity")
        .pivot("status", ["offered", "invalid", "duplicate", "loaded"])
        .count()
    )
    values_sql = ", ".join(
        f"('{table.entity}', '{table.name}')" for table in ATTRIBUTE_TABLES
    )
    tables = snapshot.spark.sql(f"VALUES {values_sql} AS tables(entity, table_name)")
    return tables.join(counts, "entity", "left").drop("entity").fillna(0)


def _find_schema_mismatches(spark: SparkSession, folder: str, name: str) -> list[str]:
    snapshot = Store(spark, folder).snapshot()
    try:
        actual_types = dict(
            (
                snapshot.read(name)
                if name in snapshot
                else spark.read.parquet(table_path(folder, name))
            ).dtypes
        )
    except AnalysisException as error:
        return [f"{name}: can't be read ({error.getCondition()})"]
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    return [
        f"{name}.{column}: expected {sql_type}, found {actual_types.get(column, 'no such column')}"
        for column, sql_type in expected_types.items()
        if actual_types.get(column) != sql_type
    ]
