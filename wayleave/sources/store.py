"""A table store with atomic multi-table commits.

Every write creates a new directory (a part) of plain Parquet or text files. A release is committed
by renaming a small manifest that lists those parts into place, so readers never see a partial
release, even if the writer crashes. Earlier releases stay readable until their data is deleted.
Only one application may write to a store at a time, but its jobs may run concurrently.
"""

import json
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from wayleave.operators.ordering import latest_per_group
from wayleave.session import run_in_parallel, new_scratch_path
from wayleave.sources.files import HadoopDirectory

# Tiered compaction threshold: this many append or upsert parts at the same level are merged into one.
# Each row is therefore rewritten once whenever the table's history grows by this factor.
MOST_PARTS = 8
# Parts used for key lookups are hash-partitioned into buckets of one to two times this size.
BYTES_PER_BUCKET = 32 << 20
MAX_BUCKETS = 1 << 16
TOMBSTONE_COL = "_removed"
_BUCKET_COL = "_bucket"
_RELEASE_COL = "_release"
_MANIFEST_DIR = "_releases"
_FILE_GROUPS = ("parts", "upserts")


class NotPublishedError(LookupError):
    """Raised when a requested table has not been published."""


class ReleaseConflictError(RuntimeError):
    """Raised when two concurrent releases modify the same table."""


class Snapshot:
    """A store's tables and writer-supplied metadata (`notes`) as of one release."""

    def __init__(
        self,
        spark: SparkSession,
        folder: HadoopDirectory,
        number: int,
        tables: dict,
        notes: dict,
    ):
        self.spark = spark
        self.folder = folder
        self.number = number
        self.tables = dict(tables)
        self.notes = dict(notes)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def require(self, *names: str) -> None:
        """Raise `NotPublishedError` if any of the tables is missing."""
        if missing := [name for name in names if name not in self]:
            raise NotPublishedError(
                f"Not published in {self.folder.path}: {', '.join(missing)}"
            )

    def parts(self, name: str) -> list[str]:
        """Return a table's data directories, relative to the store root."""
        self.require(name)
        return [*self.tables[name]["parts"], *self.tables[name].get("upserts", ())]

    def path(self, name: str) -> str:
        """Return the directory of an export or table. Raises `ValueError` if it has upserts or multiple parts."""
        if len(self.parts(name)) > 1 or self.tables[name].get("upserts"):
            raise ValueError(
                f"No single folder holds the current rows of {name}; read it, or export it"
            )
        return self.folder.locate(self.parts(name)[0])

    def read(self, name: str) -> DataFrame:
        """Read a table, merging in all upserts since it was last replaced."""
        self.require(name)
        return self._rows(self.tables[name])

    def create_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for name, entry in self.tables.items():
            if "schema" in entry:
                self.read(name).createOrReplaceTempView(name)

    def _rows(self, entry: dict) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        if not entry["upserts"]:
            return self._scan(schema, entry["parts"])
        upserts = self._last_upserts(entry)
        live_upserts = upserts.where(f"NOT {TOMBSTONE_COL}").drop(
            TOMBSTONE_COL, _RELEASE_COL
        )
        if not entry["parts"]:
            return live_upserts
        return live_upserts.unionByName(
            self._scan(schema, entry["parts"]).join(upserts, entry["key"], "left_anti")
        )

    def _last_upserts(self, entry: dict) -> DataFrame:
        upsert_schema = (
            StructType.fromJson(entry["schema"])
            .add(TOMBSTONE_COL, "boolean")
            .add(_RELEASE_COL, "integer")
        )
        upserts = self._scan(upsert_schema, entry["upserts"])
        return (
            latest_per_group(upserts, entry["key"], [_RELEASE_COL])
            if len(entry["upserts"]) > 1
            else upserts
        )

    def _scan(self, schema: StructType, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *map(self.folder.locate, parts), recursiveFileLookup=True
        )


class Release(Snapshot):
    """An open transaction. It reads its own writes, which are invisible to other readers until commit."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.spark, base.folder, base.number + 1, base.tables, base.notes
        )
        self.base = base
        self.written: list[str] = []

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace whole tables in parallel."""
        run_in_parallel(
            self.spark,
            *(partial(self._replace, name, df) for name, df in tables.items()),
        )

    def replace_for_lookup(
        self, name: str, df: DataFrame, bucket_cols: list[str], size: int
    ) -> None:
        """Create or replace a table of about `size` bytes, bucketing it by `bucket_cols` for `lookup` if large."""
        if (num_buckets := _bucket_count(size)) == 1:
            self._replace(name, df)
            return
        entry = {
            "schema": df.schema.jsonValue(),
            "upserts": [],
            "bucket_by": bucket_cols,
        }
        part = self._write_buckets(name, df, _bucket(entry, bucket_cols, num_buckets))
        self.tables[name] = entry | {"parts": [part], "buckets": {part: num_buckets}}

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed. Returns the new rows, read back from storage."""
        entry = self.tables.get(
            name, {"schema": df.schema.jsonValue(), "parts": [], "upserts": []}
        )
        part = self._write(name, df.write.parquet)
        self.tables[name] = self._extended(
            name, entry, "parts", part, partial(self._scan, df.schema)
        )
        return self._scan(df.schema, [part])

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert rows with unique, non-null keys; a row with `TOMBSTONE_COL` set to true deletes its key.

        Only the given rows are written (merge-on-read); the base table is never rewritten. Returns
        those rows, read back from storage. Upsert each table at most once per release.
        """
        if TOMBSTONE_COL not in df.columns:
            df = df.withColumn(TOMBSTONE_COL, lit(False))
        schema = df.drop(TOMBSTONE_COL).schema
        entry = self.tables.get(
            name, {"schema": schema.jsonValue(), "parts": [], "upserts": []}
        )
        part = self._write(
            name, df.withColumn(_RELEASE_COL, lit(self.number)).write.parquet
        )
        entry = {**entry, "key": list(key)}
        self.tables[name] = self._extended(
            name,
            entry,
            "upserts",
            part,
            lambda parts: self._last_upserts({**entry, "upserts": parts}),
        )
        return self._scan(schema, [part])

    def lookup(self, name: str, keys: DataFrame) -> DataFrame:
        """Return a superset of the table's current rows that match `keys`, using bucket pruning.

        Large parts are bucketed on first lookup, and only the buckets for `keys` are read. All lookups on
        a table must use the same columns, which must be a subset of its key if it receives upserts.
        """
        self.require(name)
        if not set(keys.columns) <= set(self.tables[name].get("key", keys.columns)):
            raise ValueError(f"{name} can be looked up only by columns of its key")
        if self.tables[name].get("bucket_by", keys.columns) != keys.columns:
            raise ValueError(
                f"{name} is looked up by {', '.join(self.tables[name]['bucket_by'])}"
            )
        self._deal_large_parts(name, keys.columns)
        entry = self.tables[name]
        bucket_counts = entry.get("buckets")
        if not bucket_counts:
            return self._rows(entry)
        bucket_expr = _bucket(entry, keys.columns, max(bucket_counts.values()))
        bucket_ids = [
            bucket_id for (bucket_id,) in keys.select(bucket_expr).distinct().collect()
        ]

        def prune_buckets(part: str) -> list[str]:
            if part not in bucket_counts:
                return [part]
            bucket_dirs = sorted(
                {
                    f"{part}/{_BUCKET_COL}={bucket_id % bucket_counts[part]}"
                    for bucket_id in bucket_ids
                }
            )
            return list(filter(self.folder.exists, bucket_dirs))

        pruned_paths = {
            group: [path for part in entry[group] for path in prune_buckets(part)]
            for group in _FILE_GROUPS
        }
        # Parts with fewer buckets also return rows from unrequested buckets, which may be stale without their upserts.
        return self._rows(entry | pruned_paths).where(bucket_expr.isin(bucket_ids))

    def export(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Create or replace an export in a custom format; `write_fn` is called with the output path."""
        self.tables[name] = {"parts": [self._write(name, write_fn)]}

    def _deal_large_parts(self, name: str, bucket_cols: list[str]) -> None:
        """Rewrite each large unbucketed part into a power-of-two number of buckets, one subdirectory each."""
        entry, rewritten_parts = self.tables[name], {}
        bucket_counts = {
            part: count
            for part, count in entry.get("buckets", {}).items()
            if part in self.parts(name)
        }
        for part in self.parts(name):
            if (
                part not in bucket_counts
                and (num_buckets := _bucket_count(self.folder.size(part))) > 1
            ):
                df = self.spark.read.parquet(self.folder.locate(part))
                rewritten_parts[part] = self._write_buckets(
                    name, df, _bucket(entry, bucket_cols, num_buckets)
                )
                bucket_counts[rewritten_parts[part]] = num_buckets
        if rewritten_parts:
            parts = {
                group: [rewritten_parts.get(part, part) for part in entry[group]]
                for group in _FILE_GROUPS
            }
            levels = {
                rewritten_parts.get(part, part): level
                for part, level in entry.get("folds", {}).items()
            }
            self.tables[name] = (
                entry
                | parts
                | {"folds": levels, "buckets": bucket_counts, "bucket_by": bucket_cols}
            )

    def _extended(
        self,
        name: str,
        entry: dict,
        side: str,
        new_part: str,
        merge_fn: Callable[[list[str]], DataFrame],
    ) -> dict:
        """Return `entry` with `new_part` added, compacting the last `MOST_PARTS` parts while they share a level."""
        parts = [*entry[side], new_part]
        levels = dict(entry.get("folds", {}))
        while len(parts) >= MOST_PARTS and levels.get(parts[-MOST_PARTS], 0) == (
            level := levels.get(parts[-1], 0)
        ):
            parts[-MOST_PARTS:] = [
                self._write(name, merge_fn(parts[-MOST_PARTS:]).write.parquet)
            ]
            levels[parts[-1]] = level + 1
        return {
            **entry,
            side: parts,
            "folds": {part: levels[part] for part in parts if part in levels},
        }

    def _replace(self, name: str, df: DataFrame) -> None:
        part = self._write(name, df.write.parquet)
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "parts": [part],
            "upserts": [],
        }

    def _write_buckets(self, name: str, df: DataFrame, bucket_expr: Column) -> str:
        """Write a part partitioned by bucket. Uses zstd because these parts are large and read by many batches."""
        bucketed_df = df.withColumn(_BUCKET_COL, bucket_expr).hint(
            "rebalance", _BUCKET_COL
        )
        return self._write(
            name,
            bucketed_df.write.partitionBy(_BUCKET_COL)
            .option("compression", "zstd")
            .parquet,
        )

    def _write(self, name: str, write_fn: Callable[[str], None]) -> str:
        part = self.folder.fresh_name(f"{name}/{self.number:08d}")
        self.written.append(part)
        write_fn(self.folder.locate(part))
        return part


class Store:
    """A directory of published tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self._publishing = threading.Lock()
        self._newest_seen = 0

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Store":
        """Create an empty store under the session's shared directory."""
        return cls(spark, new_scratch_path(spark, label))

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. Tables read from one snapshot are mutually consistent."""
        number = self._newest_seen
        if not number:
            manifests = (
                name
                for name in self.folder.names(_MANIFEST_DIR)
                if name.endswith(".json")
            )
            number = max(
                (int(name.removesuffix(".json")) for name in manifests), default=0
            )
        while self.folder.exists(_manifest_path(number + 1)):
            number += 1
        self._newest_seen = number
        return self.as_of(number)

    def as_of(self, number: int) -> Snapshot:
        """Return the snapshot as of release `number`; 0 is the empty store."""
        if not number:
            return Snapshot(self.spark, self.folder, 0, {}, {})
        return Snapshot(
            self.spark,
            self.folder,
            **json.loads(self.folder.read_text(_manifest_path(number))),
        )

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def publish(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Create or replace the given tables atomically in a single release."""
        with self.release() as release:
            release.replace(tables)
        return self.snapshot()

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Open a transaction that commits when the block exits. On error, roll back by deleting its writes."""
        release = Release(self.snapshot())
        try:
            yield release
        except BaseException:
            self._abandon(release)
            raise
        try:
            self._commit(release)
        except (ReleaseConflictError, FileExistsError):
            self._abandon(release)
            raise

    def _commit(self, release: Release) -> None:
        tables = _changed_entries(release.base.tables, release.tables)
        notes = _changed_entries(release.base.notes, release.notes)
        with self._publishing:
            latest = self.snapshot()
            if (
                conflicts := tables.keys()
                & _changed_entries(release.base.tables, latest.tables).keys()
            ):
                raise ReleaseConflictError(
                    f"Published by another release meanwhile: {', '.join(sorted(conflicts))}"
                )
            manifest = {
                "number": latest.number + 1,
                "tables": latest.tables | tables,
                "notes": latest.notes | notes,
            }
            self.folder.create_text(
                _manifest_path(latest.number + 1), json.dumps(manifest)
            )

    def _abandon(self, release: Release) -> None:
        for part in release.written:
            self.folder.discard(part)


def _bucket(entry: dict, bucket_cols: list[str], num_buckets: int) -> Column:
    """Build the bucket ID expression, casting `bucket_cols` to the table's types so they hash consistently."""
    schema = StructType.fromJson(entry["schema"])
    return pmod(
        xxhash64(*(col(name).cast(schema[name].dataType) for name in bucket_cols)),
        lit(num_buckets),
    )


def _bucket_count(size: int) -> int:
    """Return the number of buckets for a part of `size` bytes, rounded down to a power of two."""
    target_count = min(max(size // BYTES_PER_BUCKET, 1), MAX_BUCKETS)
    return 1 << target_count.bit_length() - 1


def _manifest_path(number: int) -> str:
    return f"{_MANIFEST_DIR}/{number:08d}.json"


def _changed_entries(before: dict, after: dict) -> dict:
    return {name: value for name, value in after.items() if before.get(name) != value}
