"""A single access point to the input tables used by query plans."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wayleave.operators.frames import union_by_name
from wayleave.session import apply_default_settings
from wayleave.sources.schemas import EVIDENCE_SCHEMAS, KINDS, SCHEMAS
from wayleave.sources.store import Store

CLEAN_LAYERS_KEY = "layers_are_clean"


@dataclass(frozen=True)
class Registry:
    """Owners, records, price lists, map layers, the road plan and the change feed.

    Tables are loaded lazily. Per-kind tables are also exposed as a union with a `kind` column,
    so that one plan can handle fields, ponds and houses.
    """

    spark: SparkSession
    table: Callable[[str], DataFrame]
    kinds: tuple[str, ...] = KINDS
    # True if the layers contain only current shapes, so plans can skip revalidation.
    layers_are_clean: bool = False
    # Stored validation results for every layer row, if computed; see `plans.layers.with_validated_layers`.
    layer_checks: DataFrame | None = None
    # Parcel numbers for which that validation found more than one geometry.
    layer_resurveys: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Registry":
        """Read `<folder>/<table>.parquet` with the declared schemas, or a store populated by the load jobs.

        A store is read at its latest snapshot, including all merges. It has no change feed.
        """

        def read_table(name: str) -> DataFrame:
            return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))

        snapshot = Store(apply_default_settings(spark), folder).snapshot()
        if snapshot.tables.keys() & SCHEMAS.keys():
            return cls(
                spark,
                cache(snapshot.read),
                layers_are_clean=snapshot.notes.get(CLEAN_LAYERS_KEY, False),
            )
        return cls(spark, cache(read_table))

    def only(self, *kinds: str) -> "Registry":
        """Return a registry whose unioned tables include only the given kinds."""
        return self if kinds == self.kinds else replace(self, kinds=kinds)

    def with_records(self, records: DataFrame) -> "Registry":
        """Return a copy with the record tables replaced by `records`, split by `kind`."""
        tables = {
            f"{kind}_records": records.where(col("kind") == kind).drop("kind")
            for kind in self.kinds
        }
        return self.with_tables(**tables)

    def with_tables(self, **tables: DataFrame) -> "Registry":
        """Return a copy with the given tables overridden."""
        return replace(
            self,
            table=lambda name: tables[name] if name in tables else self.table(name),
        )

    @property
    def owners(self) -> DataFrame:
        return self.table("owners")

    @property
    def road(self) -> DataFrame:
        return self.table("road")

    @property
    def changes(self) -> DataFrame:
        return self.table("registry_changes")

    @cached_property
    def records(self) -> DataFrame:
        """Union of the record tables: kind, num, owner_id, type_code and floors (null except for houses)."""
        records = self._stacked("records")
        return (
            records
            if "house" in self.kinds
            else records.withColumn("floors", lit(None).cast("int"))
        )

    @cached_property
    def prices(self) -> DataFrame:
        """Union of the price tables: kind, type_code, price and type_name."""
        return self._stacked("type")

    @cached_property
    def layers(self) -> DataFrame:
        """Union of the map layers, including invalid geometries: kind, gid, num, district and geom."""
        return self._stacked("geom")

    def _stacked(self, suffix: str) -> DataFrame:
        return union_by_name(
            self.table(f"{kind}_{suffix}").selectExpr(f"'{kind}' AS kind", "*")
            for kind in self.kinds
        )


def read_evidence(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an evidence table (tracings, claim changes or audits) with its declared schema."""
    return spark.read.schema(EVIDENCE_SCHEMAS[name]).parquet(table_path(folder, name))


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a directory of them."""
    return f"{folder.rstrip('/')}/{name}.parquet"
