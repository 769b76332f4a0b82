"""Test that key lookups return current rows and scan only the relevant files rather than the full table."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_tuples
from wayleave.sources import store as stores
from wayleave.sources.registry import Registry
from wayleave.sources.store import TOMBSTONE_COL, Snapshot, Store
from wayleave.streaming.accounts import follow_open_faults
from wayleave.streaming.feed import Feed, finish


@pytest.fixture
def rows_scanned(monkeypatch) -> list[int]:
    """Record the row count of each Parquet file included in a snapshot scan."""
    row_counts, original_scan = [], Snapshot._scan

    def spy_scan(snapshot, schema, parts):
        files = (
            file
            for part in parts
            for file in Path(snapshot.folder.locate(part)).rglob("*.parquet")
        )
        row_counts.extend(pq.read_metadata(file).num_rows for file in files)
        return original_scan(snapshot, schema, parts)

    monkeypatch.setattr(Snapshot, "_scan", spy_scan)
    return row_counts


def count_stored_rows(store: Store) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(store.folder.path).rglob("*.parquet")
    )


def test_lookup_returns_only_current_rows_across_parts_of_different_sizes(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stores, "BYTES_PER_BUCKET", 2000)
    monkeypatch.setattr(stores, "MOST_PARTS", 3)
    store.publish({"t": spark.range(0, 2000, 50, 1).selectExpr("id", "0 AS value")})
    expected, lookup_keys = dict.fromkeys(range(0, 2000, 50), 0), [0, 7, 100, 350, 5000]
    for step in (1, 5, 2, 100):
        updates_df = spark.range(0, 2000, step).selectExpr(
            "id", f"{step} AS value", f"id % 7 = {step % 7} AS {TOMBSTONE_COL}"
        )
        expected |= {
            key: None if is_deleted else value
            for key, value, is_deleted in collect_tuples(updates_df)
        }
        current_rows = {
            (key, value) for key, value in expected.items() if value is not None
        }
        with store.release() as release:
            release.upsert("t", updates_df, ["id"])
            actual = collect_tuples(
                release.lookup(
                    "t",
                    spark.createDataFrame([(key,) for key in lookup_keys], "id int"),
                )
            )
        assert (
            {row for row in current_rows if row[0] in lookup_keys}
            <= set(actual)
            < current_rows
        )
        assert len(actual) == len(set(actual))
    assert sorted(collect_tuples(store.read("t"))) == sorted(current_rows)
    with store.release() as release:
        assert release.lookup("t", spark.range(0)).count() == 0
        with pytest.raises(ValueError, match="columns of its key"):
            release.lookup("t", updates_df.select("value"))


def test_lookup_finds_null_and_hot_keys(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "BYTES_PER_BUCKET", 2000)
    store.publish(
        {
            "t": spark.range(3000).selectExpr(
                "id", "element_at(array(NULL, -1, id), int(id % 3) + 1) AS key"
            )
        }
    )
    with store.release() as release:
        result_df = release.lookup(
            "t", spark.createDataFrame([(None,), (-1,)], "key long")
        )
        assert result_df.where("key IS NULL OR key = -1").count() == 2000
        with pytest.raises(ValueError, match="looked up by key"):
            release.lookup("t", spark.range(1))


def test_small_batch_io_does_not_scale_with_registry_size(
    spark, village, tmp_path, monkeypatch, rows_scanned
):
    monkeypatch.setattr(stores, "BYTES_PER_BUCKET", 6000)
    base_registry = Registry.open(spark, village)
    schema = base_registry.changes.schema
    geom = base_registry.table("field_geom").select("geom").limit(1).scalar()

    def measure_batch_io(size: int) -> tuple[int, int]:
        ids_df = spark.range(size).selectExpr(
            "id AS gid", "string(id) AS num", "string(id) AS owner_id"
        )
        owners = ids_df.select("owner_id").unionByName(
            base_registry.owners.limit(0), allowMissingColumns=True
        )
        records = ids_df.selectExpr("num", "owner_id", "'paddy' AS type_code")
        geometries = ids_df.selectExpr("gid", "num", "'north' AS district").withColumn(
            "geom", geom
        )
        registry = base_registry.with_tables(
            owners=owners, field_records=records, field_geom=geometries
        )
        feed = Feed(spark, "registry_changes", str(tmp_path / f"feed-{size}"))
        store = Store(spark, str(tmp_path / f"store-{size}"))
        for change_id in (1, 2):
            change = {
                "change_id": change_id,
                "entity": "owner",
                "op": "delete",
                "record_key": str(change_id),
            }
            change |= dict.fromkeys(
                ["changed_at", "received_at"], datetime(2025, 1, change_id, tzinfo=UTC)
            )
            spark.createDataFrame([change], schema).write.mode("append").parquet(
                feed.folder
            )
            rows_scanned.clear()
            row_count_before = count_stored_rows(store)
            finish(follow_open_faults(registry, feed, store))
        io_counts = sum(rows_scanned), count_stored_rows(store) - row_count_before
        orphaned = (
            store.read("open_faults").where("kind = 'field' AND no_owner").select("num")
        )
        assert sorted(collect_tuples(orphaned)) == [("1",), ("2",)]
        return io_counts

    (read_small, written_small), (read_large, written_large) = measure_batch_io(
        5000
    ), measure_batch_io(40_000)
    assert written_large == written_small < 10
    assert read_large < 2 * read_small
