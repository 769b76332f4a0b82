"""Queries for data loading, compensation jobs and compensation reports."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wayleave.functions.geometry import whole_area
from wayleave.jobs import compensation, conveyance, delivery, loading, updates
from wayleave.operators.frames import union_by_name
from wayleave.plans import registers
from wayleave.plans.changes import apply_changes
from wayleave.plans.layers import with_validated_layers
from wayleave.session import materialize
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import ATTRIBUTE_TABLES, KINDS, LAND_KINDS
from wayleave.sources.store import NotPublishedError, Store


def registry_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create and load the seven attribute tables, and return input, rejected and loaded row counts."""
    return loading.load_registry(
        Registry.open(spark, folder), Store.fresh(spark, "registry")
    )


def layer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the road and parcel layers and return the load status of each row."""
    store = Store.fresh(spark, "layers")
    loading.load_layers(Registry.open(spark, folder), store)
    return loading.get_layer_load_status(store.snapshot())


def field_compensation(spark: SparkSession, folder: str) -> DataFrame:
    """Run the field job and return its register of land taken and compensation due per field."""
    return _publish_and_read_register(spark, folder, "field")


def pond_compensation(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pond job and return its register of land taken and compensation due per pond."""
    return _publish_and_read_register(spark, folder, "pond")


def house_compensation(spark: SparkSession, folder: str) -> DataFrame:
    """Run the house job and return its register of all units in buildings that intersect the corridor."""
    return _publish_and_read_register(spark, folder, "house")


def taking_valuations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the area, list value and recorded owner number of each taking, before the owner lookup."""
    registry = Registry.open(spark, folder)
    priced_takings = registers.with_price(
        registers.compute_takings(registry), registry.prices
    )
    return priced_takings.select("kind", "num", "recorded_owner", "area", "area_money")


def household_supplements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each taking's supplement of one percent per household member."""
    return registers.household_supplements(
        registers.build_registers(Registry.open(spark, folder))
    )


def owner_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the legacy totals report, which counts amounts more than once; see `owner_amounts_due`."""
    registry = Registry.open(spark, folder)
    store = Store.fresh(spark, "totals")
    compensation.publish_registers(registry, store)
    compensation.publish_totals(registry, store)
    return compensation.published_report(store.snapshot(), "totals_report")


def compensation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from input validation to totals, and list the outputs with row counts and amounts."""
    output_path = Store.fresh(spark, "compensation").folder.path
    return compensation.run_summary(
        compensation.run_compensation(spark, folder, output_path)
    )


def compensation_republish(spark: SparkSession, folder: str) -> DataFrame:
    """Republish after a price change, simulating an interruption, and return the state visible to readers at each stage."""
    return updates.run_recovery_drill(
        Registry.open(spark, folder), Store.fresh(spark, "republish")
    )


def land_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the field and pond reports and read them back."""
    return _write_and_read_reports(spark, folder, *LAND_KINDS)


def house_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the house report and read it back."""
    return _write_and_read_reports(spark, folder, "house").drop("kind")


def single_job_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the jobs individually, the last two with the change feed applied, and list the outputs after each step."""
    base_registry = Registry.open(spark, folder)
    output_path = Store.fresh(spark, "jobs").folder.path
    updated_registry = apply_changes(base_registry)
    steps = [
        (name, base_registry) for name in ("field", "totals", "house", "pond", "totals")
    ]
    summaries = []
    for step, (name, registry) in enumerate(
        [*steps, ("pond", updated_registry), ("totals", updated_registry)], 1
    ):
        # The totals job raises until all three registers are published.
        with suppress(NotPublishedError):
            compensation.run_job(name, registry, Store(spark, output_path))
        summaries.append(
            compensation.run_summary(Store(spark, output_path).snapshot()).selectExpr(
                f"{step} AS step", "*"
            )
        )
    return union_by_name(summaries)


def register_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the registers to stable paths, refresh and re-export them, and read the exports back."""
    registry = with_validated_layers(Registry.open(spark, folder))
    store = Store.fresh(spark, "export")
    compensation.publish_registers(registry, store)
    delivery.export_results(store)
    updates.refresh_registers(apply_changes(registry, ATTRIBUTE_TABLES), store)
    paths = delivery.export_results(store)
    columns = (
        "num",
        "type_code",
        "price",
        "owner_id",
        "owner_name",
        "area",
        "sum_money",
    )
    exported = union_by_name(
        spark.read.parquet(paths[f"{kind}_all"]).withColumn("kind", lit(kind))
        for kind in KINDS
    )
    return exported.select("kind", *columns, whole_area().alias("geom_area"))


def replaced_table_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Run the jobs, rerun two with the change feed applied, and list the stored tables before and after cleanup."""
    registry = with_validated_layers(Registry.open(spark, folder))
    store = Store.fresh(spark, "cleanup")
    compensation.compensate_all(registry, store)
    first_snapshot = store.snapshot()
    compensation.compensate_all(apply_changes(registry).only("field", "house"), store)

    def list_stored_tables(stage: str) -> DataFrame:
        row_counts = (
            spark.read.parquet(store.folder.locate(part)).select(
                lit(stage).alias("moment"),
                lit(1 if part in first_snapshot.parts(name) else 2).alias("run"),
                lit(name).alias("output_name"),
                lit(state).alias("state"),
                count("*").alias("row_count"),
            )
            for name, part, state in delivery.list_stored_copies(store)
            if name.endswith(("_all", "_fault"))
        )
        return materialize(union_by_name(row_counts))

    before_cleanup = list_stored_tables("before")
    delivery.delete_replaced_copies(store)
    return before_cleanup.union(list_stored_tables("after"))


def land_conveyance(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the registry with taken buildings and land removed and each remnant as a separate parcel."""
    published = conveyance.apply_conveyance(
        Registry.open(spark, folder), Store.fresh(spark, "conveyance")
    )
    return conveyance.conveyed_parcels(published)


def _publish_and_read_register(
    spark: SparkSession, folder: str, kind: str
) -> DataFrame:
    store = Store.fresh(spark, f"{kind}-compensation")
    compensation.compensate(Registry.open(spark, folder), store, kind)
    return store.read(f"{kind}_all").drop("geom")


def _write_and_read_reports(spark: SparkSession, folder: str, *kinds: str) -> DataFrame:
    register_rows = materialize(
        registers.build_registers(Registry.open(spark, folder).only(*kinds))
    )
    with Store.fresh(spark, "reports").release() as release:
        for kind in kinds:
            compensation.export_report(
                release,
                f"{kind}_report",
                register_rows.where(register_rows.kind == kind),
            )
    reports = {
        kind: compensation.published_report(release, f"{kind}_report") for kind in kinds
    }
    return union_by_name(
        report.selectExpr(f"'{kind}' AS kind", "*") for kind, report in reports.items()
    )
