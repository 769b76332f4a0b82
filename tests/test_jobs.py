"""Test batch job publishing, input validation and reruns."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.brute import answers
from tests.brute import geometry as g
from tests.brute.world import ATTRIBUTE_ENTITIES, ReferenceRegistry
from tests.compare import assert_same_rows, collect_tuples
from tests.village import (
    OWNERS,
    ROADS,
    VILLAGE,
    make_centre_line,
    make_rectangular_plot,
)
from wayleave.cli import main
from wayleave.jobs import loading, updates
from wayleave.plans.changes import apply_changes
from wayleave.plans.roads import corridor_tiles, strip_measures
from wayleave.queries import catalogue
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import ATTRIBUTE_TABLES
from wayleave.sources.store import Store


@pytest.fixture(scope="module")
def registry(spark, village):
    return Registry.open(spark, village)


@pytest.fixture(scope="module")
def published(spark, village, tmp_path_factory):
    """Run the full pipeline on the village dataset via the CLI and return the published snapshot."""
    output_dir = str(tmp_path_factory.mktemp("run"))
    main(["run", village, output_dir, "--run-id", "first"])
    return Store(spark, output_dir).snapshot()


def test_published_tables_can_be_queried_in_sql(spark, published):
    published.create_views()
    assert collect_tuples(
        spark.sql("SELECT sum_money FROM field_all WHERE num = 'half-up'")
    ) == [(354.0,)]


def test_strict_run_publishes_nothing_if_any_kind_has_a_violation(
    spark, make_tables, store
):
    def make_layer(num):
        return [
            {
                "gid": 1,
                "num": num,
                "district": None,
                "geom": make_rectangular_plot(0, -5, 10, 5),
            }
        ]

    road = {
        "gid": 1,
        "num": "R",
        "route": "R",
        "width": 10,
        "geom": make_centre_line([(0, 0), (50, 0)]),
    }
    folder = make_tables(
        {
            "road": [road],
            "field_geom": make_layer("far too long a number"),
            "pond_geom": make_layer("P"),
        }
    )
    for _ in ("new store", "filled store"):
        files_before = {
            path for path in Path(store.folder.path).rglob("*") if path.is_file()
        }
        with pytest.raises(SystemExit, match=r"because of field.num: 1 x too_long$"):
            main(["run", folder, store.folder.path, "--strict"])
        assert {
            path for path in Path(store.folder.path).rglob("*") if path.is_file()
        } == files_before
        store.publish({"pond_all": spark.range(1)})


def test_single_job_runs_in_isolation_and_exports_to_stable_path(
    village, village_world, store, capsys
):
    main(["job", "pond", village, store.folder.path])
    for _ in range(2):
        main(["export", store.folder.path])
    exported = pq.read_table(f"{store.folder.path}/exports/pond_all").drop_columns(
        "geom"
    )
    assert_same_rows(
        collect_tuples(exported),
        answers.REFERENCE_QUERIES["pond_compensation"][0](village_world),
        1,
    )
    capsys.readouterr()
    main(["stored", store.folder.path])
    table_states = [line.split()[:2] for line in capsys.readouterr().out.splitlines()]
    assert [state for name, state in table_states if name == "pond_all"] == [
        "current",
        "exported",
        "replaced",
    ]
    assert all(name.startswith("pond") for name, _ in table_states)


def test_run_rejects_duplicate_and_null_keys_before_publishing(
    spark, make_tables, tmp_path
):
    folder = make_tables(
        {**VILLAGE, "owners": OWNERS + OWNERS[:2], "road": [{**ROADS[0], "gid": None}]}
    )
    with pytest.raises(
        SystemExit, match="owners: 2 x repeated_key; road: 1 x null_key"
    ):
        main(["run", folder, str(tmp_path / "out")])
    assert not (tmp_path / "out").exists()
    violations = collect_tuples(catalogue()["table_violations"](spark, folder))
    assert_same_rows(
        violations, answers.table_violations(ReferenceRegistry.read(folder)), 4
    )


def test_validation_rejects_missing_tables_and_columns(spark, village, tmp_path):
    pq.write_table(
        pq.read_table(f"{village}/owners.parquet").drop_columns("members"),
        tmp_path / "owners.parquet",
    )
    with pytest.raises(
        loading.InputError, match="owners.members: expected int.*road: can't be read"
    ):
        loading.validate_inputs(spark, str(tmp_path))


def test_load_keeps_first_row_per_key_records_quarantine_reasons_and_rejects_rerun(
    registry, village, store
):
    main(["load", village, store.folder.path])
    assert ("VNOREC1", "VNEW", 7, "V10") in collect_tuples(store.read("house_records"))
    quarantined = collect_tuples(
        store.read("registry_quarantine").select(
            "record_key", "status", "reasons.column_name"
        )
    )
    assert ("V9", "invalid", ["owner_name"]) in quarantined
    assert ("half-up", "duplicate", []) in quarantined
    with pytest.raises(loading.TableExistsError):
        loading.load_registry(registry, store)

    initial_status = collect_tuples(loading.get_layer_load_status(store.snapshot()))
    loading.load_layers(registry, store)
    assert_same_rows(
        collect_tuples(loading.get_layer_load_status(store.snapshot())),
        initial_status,
        2,
    )


def test_loaded_store_can_be_used_as_input(spark, village, village_world, store):
    main(["load", village, store.folder.path])
    main(["merge", village, store.folder.path])
    loading.validate_inputs(spark, store.folder.path)
    assert Registry.open(spark, store.folder.path).layers_are_clean
    valuations = catalogue()["taking_valuations"](spark, store.folder.path)
    assert_same_rows(
        collect_tuples(valuations),
        answers.taking_valuations(village_world.after(ATTRIBUTE_ENTITIES)),
        2,
    )


def test_merge_handles_out_of_order_and_replayed_changes(
    registry, store, village_world
):
    store.publish(
        {table.name: registry.table(table.name) for table in ATTRIBUTE_TABLES}
    )
    updates.merge_changes(registry.changes.where("received_at = changed_at"), store)
    updates.merge_changes(
        registry.changes.where("received_at != changed_at OR entity = 'owner'"), store
    )
    assert_same_rows(
        collect_tuples(updates.get_merged_rows(store.snapshot())),
        answers.registry_merge(village_world),
        2,
    )
    assert store.read("change_quarantine").where("entity = 'owner'").count() == 8


def test_corridor_tile_geometry_matches_area_and_stays_within_bounds(registry):
    for tile in corridor_tiles(registry).toArrow().to_pylist():
        region, (x, y) = g.Region.of(tile["geom"]), (
            500 * tile["tile_x"],
            500 * tile["tile_y"],
        )
        assert region.whole_area == pytest.approx(tile["area"])
        assert g.area(
            region.inside([g.rectangle(x, y, x + 500, y + 500)])
        ) == pytest.approx(tile["area"])


def test_floating_point_widths_are_halved_without_truncation(registry):
    road = registry.road.where("num = 'VR6'")
    float_registry = Registry(
        registry.spark,
        {"road": road.withColumn("width", road.width.cast("double"))}.get,
    )
    section_filter = f"gid = {road.first().gid}"
    int_measures, float_measures = (
        strip_measures(source).where(section_filter).first()
        for source in (registry, float_registry)
    )
    assert float_measures.span_x - int_measures.span_x == pytest.approx(1.0, abs=0.01)


def test_cli_lists_queries_and_writes_results(
    spark, village, village_world, tmp_path, capsys
):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalogue()
    )
    main(["query", "shape_measures", village, str(tmp_path / "measures")])
    assert pq.read_table(tmp_path / "measures").num_rows == len(village_world.shapes)
