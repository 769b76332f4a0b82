"""Test streams with out-of-order rows, duplicate rows and failures just before or after a commit."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.brute.answers import (
    REFERENCE_QUERIES,
    change_violations,
    layer_load,
    stream_change_activity,
)
from tests.compare import assert_same_rows, collect_tuples
from wayleave.cli import main
from wayleave.sources import store as stores
from wayleave.sources.registry import Registry
from wayleave.sources.store import Store
from wayleave.streaming import STREAMS, takings
from wayleave.streaming.feed import Feed, finish


class FailingStore(Store):
    """Store that simulates a crash just before or just after committing a stream's second batch."""

    def __init__(self, spark, path, stream, after):
        super().__init__(spark, path)
        self.stream, self.after = stream, after

    def _commit(self, release):
        should_fail = (
            release.notes.get(self.stream) == 1 != release.base.notes.get(self.stream)
        )
        if self.after or not should_fail:
            super()._commit(release)
        if should_fail:
            raise OSError("power cut")


def run_with_stops(spark, tables, folder, name):
    table, start_stream = STREAMS[name]
    rows = pq.read_table(f"{tables}/{table}.parquet")
    rows = rows.sort_by(
        [("changed_at" if table == "registry_changes" else "gid", "descending")]
    )
    (folder / "feed").mkdir()
    feed = Feed(spark, table, str(folder / "feed"), files_per_batch=1)
    output_path = str(folder / "store")
    start_query = partial(start_stream, Registry.open(spark, tables), feed)

    pq.write_table(
        rows.take([i for i in range(len(rows)) if i % 2 == 0]),
        folder / "feed" / "first.parquet",
    )
    finish(start_query(Store(spark, output_path)))
    pq.write_table(
        rows.take([i for i in range(len(rows)) if i % 2 or i % 3 == 0]),
        folder / "feed" / "second.parquet",
    )
    for after in (False, True):
        with pytest.raises(StreamingQueryException, match="power cut"):
            finish(start_query(FailingStore(spark, output_path, name, after)))
    finish(start_query(Store(spark, output_path)))
    return Store(spark, output_path).snapshot()


@pytest.fixture(scope="module")
def outcomes(spark, village, background, selected_names, tmp_path_factory):
    submit_run = partial(background.submit, run_with_stops, spark, village)
    with pytest.MonkeyPatch.context() as monkeypatch:
        # Lower the limits so even the small village tables are partitioned into buckets and map sheets.
        monkeypatch.setattr(stores, "BYTES_PER_BUCKET", 1000)
        monkeypatch.setattr(takings, "SHEET_CELLS", 1)
        yield {
            name: submit_run(tmp_path_factory.mktemp(name), name)
            for name in selected_names
        }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_output_has_no_lost_or_duplicate_rows(name, outcomes, village_world):
    stored_df = outcomes[name].result().read(name)
    if name == "registry_state":
        stored_df = stored_df.select(
            "entity", "record_key", "change_id", "changed_at", "op", "change_count"
        )
    reference_query, key_columns = REFERENCE_QUERIES[f"stream_{name}"]
    assert_same_rows(
        collect_tuples(stored_df), reference_query(village_world), key_columns
    )


@pytest.mark.parametrize("name", ["registry_state"])
def test_invalid_changes_are_quarantined_once(name, outcomes, village_world):
    quarantined_df = (
        outcomes[name]
        .result()
        .read("change_quarantine")
        .selectExpr("change_id", "inline(reasons)")
    )
    assert_same_rows(
        collect_tuples(quarantined_df), change_violations(village_world), 2
    )


@pytest.mark.parametrize(
    "name, layer, table",
    [
        ("field_takings", "field", "outline_quarantine"),
        ("road_takings", "road", "road_quarantine"),
    ],
)
def test_invalid_rows_are_quarantined_once(name, layer, table, outcomes, village_world):
    rows = (row for row in layer_load(village_world) if row[0] == layer)
    rejected = [
        (gid, status)
        for _, gid, _, status in rows
        if status not in ("loaded", "superseded")
    ]
    assert_same_rows(
        collect_tuples(outcomes[name].result().read(table).select("gid", "status")),
        rejected,
        1,
    )


def test_cli_follow_command_processes_feed(village, village_world, store, tmp_path):
    (tmp_path / "feed").mkdir()
    pq.write_table(
        pq.read_table(f"{village}/registry_changes.parquet"),
        tmp_path / "feed" / "all.parquet",
    )
    main(
        [
            "follow",
            "change_activity",
            village,
            store.folder.path,
            "--feed",
            str(tmp_path / "feed"),
        ]
    )
    assert_same_rows(
        collect_tuples(store.read("change_activity")),
        stream_change_activity(village_world),
        2,
    )
