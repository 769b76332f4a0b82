"""Test every query against the brute-force reference, using the smallest dataset plus the village edge cases."""

import math
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest

from tests.brute import answers
from tests.brute import geometry as g
from tests.brute.world import (
    ATTRIBUTE_ENTITIES,
    KINDS,
    ReferenceRegistry,
    find_geometry_defect,
    group_by,
    sum_non_null,
)
from tests.compare import assert_same_rows, collect_tuples
from tests.village import VILLAGE


@pytest.fixture(scope="module")
def folder(make_tables):
    return make_tables(VILLAGE, on_top=True)


@pytest.fixture(scope="module")
def world(folder):
    return ReferenceRegistry.read(folder)


@pytest.fixture
def result(results, name):
    return results[name].result()


def parametrize_query(name):
    return pytest.mark.parametrize("name", [name])


@pytest.mark.parametrize("name", answers.REFERENCE_QUERIES)
def test_query_matches_brute_force_reference(name, result, world):
    reference_query, key_columns = answers.REFERENCE_QUERIES[name]
    assert result.num_rows > 0
    assert_same_rows(collect_tuples(result), reference_query(world), key_columns)


@parametrize_query("field_compensation")
def test_field_compensation_matches_hand_calculated_values(result):
    actual = {
        row["num"]: (row["area"], row["members_price"], row["sum_money"])
        for row in result.to_pylist()
    }
    assert actual["half-down"] == (250.0, 2, 252.0)
    assert actual["half-up"] == (350.0, 4, 354.0)
    assert actual["touch"] == actual["tip"] == (0.0, 0, 0.0)
    assert actual["holed"] == (320.0, -29, -989.0)
    assert actual["junction"] == (800.0, None, None)
    assert actual["bow tie"] == (150.0, None, None)
    assert actual["spike"] == actual["dot"] == (0.0, None, None)
    assert not {"near miss", "moved off", "open"} & actual.keys()


@parametrize_query("land_clips")
def test_clips_match_acquired_land(result, world):
    assert_same_rows(
        collect_tuples(result.drop_columns("geom")),
        answers.compute_clip_measures(world),
        2,
    )
    for row in result.to_pylist():
        shape = world.shapes[row["kind"], row["num"]]
        clip = g.Region.of(row["geom"])
        assert find_geometry_defect(row["geom"], "polygons") == (
            None if row["area"] else "empty"
        )
        assert clip.whole_area == pytest.approx(row["area"], abs=1e-5)
        acquired_parts = g.intersect_parts(clip.inside(shape.parts), world.hits[shape])
        assert g.area(acquired_parts) == pytest.approx(row["area"], abs=1e-4)


@parametrize_query("least_cost_alignment")
def test_alignments_are_least_cost_paths(result, world):
    land_values = {cell[:2]: cell[-1] for cell in answers.land_value_grid(world)}

    def get_cell_cost(cell):
        return land_values.get(cell, 1_000_000.0)

    assert sorted(result["route"].to_pylist()) == sorted(world.routes)
    for route, path_cost, cells in collect_tuples(result):
        roads = sorted(world.routes[route], key=lambda road: road.gid)
        start, end = (
            (int(x // 100), int(y // 100))
            for x, y in (roads[0].lines[0][0], roads[-1].lines[-1][-1])
        )
        assert (cells[0], cells[-1], len(set(cells))) == (start, end, len(cells))
        assert all(math.dist(*step) == 1 for step in pairwise(cells))
        assert all(
            g.boxes_intersect(g.bounding_box([start, end]), cell * 2, margin=10)
            for cell in cells
        )
        assert path_cost == pytest.approx(sum(map(get_cell_cost, cells)))
        assert path_cost == pytest.approx(
            answers.min_path_cost(get_cell_cost, start, end, margin=10)
        )


@parametrize_query("approx_land_budget")
def test_land_budget_is_accurate_to_one_cent(result, world):
    shape_groups = group_by(
        answers.filter_by_kind(world.shapes.values(), "field", "pond"),
        lambda shape: (shape.kind, shape.district),
    )
    register_groups = group_by(world.register, lambda row: (row.kind, row.district))
    assert result.num_rows == len(shape_groups)
    for kind, district, shape_count, area, amount in collect_tuples(result):
        assert shape_count == len(shape_groups[kind, district])
        assert area == pytest.approx(
            sum_non_null((row.area for row in register_groups[kind, district]), 0),
            abs=0.01,
        )
        assert amount == pytest.approx(
            sum_non_null(
                (row.area_money for row in register_groups[kind, district]), 0
            ),
            abs=0.01,
        )


@parametrize_query("approx_owners_affected")
def test_approx_owner_counts_are_within_tolerance(result, world):
    owned_rows = [row for row in world.register if row.owner_id is not None]
    rows_by_scope = {
        ("all", None): owned_rows,
        **group_by(owned_rows, lambda row: ("district", row.district)),
    }
    assert result.num_rows == len(rows_by_scope)
    for scope, district, taking_count, owner_count in collect_tuples(result):
        assert taking_count == len(rows_by_scope[scope, district])
        assert owner_count == pytest.approx(
            answers.count_distinct_owners(rows_by_scope[scope, district]),
            rel=0.05,
            abs=2,
        )


@parametrize_query("approx_payment_quantiles")
def test_approx_quantiles_are_actual_payments_within_rank_tolerance(result, world):
    assert result.num_rows == 4 * 6
    for kind, pct, payment_count, amount in collect_tuples(result):
        payments = sorted(
            r.sum_money
            for r in world.register
            if r.sum_money is not None and kind in ("all", r.kind)
        )
        ranks = [
            rank
            for rank, value in enumerate(payments, 1)
            if value == pytest.approx(amount)
        ]
        assert payment_count == len(payments)
        assert (
            min(abs(rank - payment_count * pct / 100) for rank in ranks)
            <= 0.005 * payment_count + 1
        )


@parametrize_query("layer_topology_repair")
def test_repaired_layers_have_valid_topology(result, world, folder):
    all_rows = {(row["kind"], row["num"]): row for row in result.to_pylist()}
    valid_rows = {key: row for key, row in all_rows.items() if row["refusal"] is None}
    regions = [
        g.Region.of(row["geom"])
        for row in valid_rows.values()
        if row["geom"]["polygons"]
    ]
    nums_by_kind = {
        kind: pq.read_table(f"{folder}/{kind}_geom.parquet")["num"].drop_null()
        for kind in KINDS
    }
    assert len(all_rows) == result.num_rows
    assert all_rows.keys() == {
        (kind, num) for kind, nums in nums_by_kind.items() for num in nums.to_pylist()
    }
    assert world.shapes.keys() - valid_rows.keys() == {("field", "dot")}
    assert all_rows["field", "dot"]["refusal"] == "no_area"
    assert all(
        find_geometry_defect(row["geom"], "polygons") in (None, "empty")
        for row in valid_rows.values()
    )
    assert all(
        region.whole_area == pytest.approx(g.area(region.parts), abs=1e-4)
        for region in regions
    )
    candidate_pairs = (
        (a, b) for a, b in combinations(regions, 2) if g.boxes_intersect(a.box, b.box)
    )
    assert (
        max(g.area(g.intersect_parts(a.parts, b.parts)) for a, b in candidate_pairs)
        < 1e-4
    )

    def get_repairs_and_area(num):
        return valid_rows["field", num]["repairs"], round(
            valid_rows["field", num]["area"], 6
        )

    assert get_repairs_and_area("touch") == ([], 400.0)
    assert get_repairs_and_area("open") == (["closed_ring"], 100.0)
    assert get_repairs_and_area("nan") == (["dropped_points"], 50.0)
    assert get_repairs_and_area("spike") == (["removed_spike"], 400.0)
    assert get_repairs_and_area("bow tie") == (["uncrossed"], 200.0)
    assert get_repairs_and_area("snap-2") == (["snapped"], 400.1)
    assert get_repairs_and_area("half-down") == (["yielded_overlap"], 1000.0 - 15 * 13)
    assert (
        get_repairs_and_area("copy-1")
        == get_repairs_and_area("copy-2")
        == (["yielded_overlap"], 0.0)
    )


@parametrize_query("land_conveyance")
def test_conveyance_subtracts_corridor_from_map(result, world):
    rows_by_key = group_by(result.to_pylist(), lambda row: (row["kind"], row["num"]))
    remnants = {row[:2]: row[3:5] for row in answers.parcel_remnants(world)}
    affected_buildings = {
        shape.num[:6] for shape in world.hits if shape.kind == "house"
    }
    clipped_keys = {
        (row.kind, row.num)
        for row in world.register
        if row.kind != "house" and row.area >= 0.01
    }
    known_keys = world.shapes.keys() | world.records.keys()
    assert rows_by_key.keys() <= known_keys
    for key in known_keys:
        rows, shape = sorted(
            rows_by_key.get(key, []), key=lambda row: row["piece"]
        ), world.shapes.get(key)
        areas = [row["area"] for row in rows]
        if key[0] == "house" and key[1][:6] in affected_buildings:
            assert not rows
        elif key in clipped_keys:
            assert [row["piece"] for row in rows] == list(
                range(1, remnants[key][0] + 1)
            )
            assert areas == sorted(areas, reverse=True) and sum(areas) == pytest.approx(
                remnants[key][1], abs=1e-4
            )
            assert [
                g.Region.of(row["geom"]).whole_area for row in rows
            ] == pytest.approx(areas, abs=1e-4)
        else:
            (row,) = rows
            assert (row["piece"], row["geom"] and g.Region.of(row["geom"]).rings) == (
                0,
                shape and shape.rings,
            )
            assert row["area"] == (
                shape and pytest.approx(g.area(shape.parts), abs=1e-4)
            )


@parametrize_query("register_export")
def test_exports_contain_refreshed_registers(result, world):
    expected = (
        (
            r.kind,
            r.num,
            r.type_code,
            r.price,
            r.owner_id,
            r.owner_name,
            r.area,
            r.sum_money,
            r.area,
        )
        for r in world.after(ATTRIBUTE_ENTITIES).register
    )
    assert_same_rows(collect_tuples(result), expected, 2)


@parametrize_query("replaced_table_cleanup")
def test_cleanup_removes_only_replaced_tables(result, world):
    old, new = (
        {row[0]: row[1] for row in answers.compensation_run(state)}
        for state in (world, world.after())
    )
    rerun_tables = [
        f"{kind}_{suffix}" for kind in ("field", "house") for suffix in ("all", "fault")
    ]
    current = [(1, name, "current", old[name]) for name in ("pond_all", "pond_fault")]
    current += [(2, name, "current", new[name]) for name in rerun_tables]
    expected = [(phase, *row) for phase in ("before", "after") for row in current]
    assert_same_rows(
        collect_tuples(result),
        expected
        + [("before", 1, name, "replaced", old[name]) for name in rerun_tables],
        3,
    )


@parametrize_query("single_job_run")
def test_single_job_changes_only_its_own_outputs(result, world):
    old, new = (
        list(answers.compensation_run(state)) for state in (world, world.after())
    )
    jobs = [
        ("field",),
        ("field",),
        ("field", "house"),
        tuple(KINDS),
        (*KINDS, "totals"),
        ("field", "house", "totals"),
    ]
    steps = enumerate([*jobs, ("field", "house")], 1)
    expected = [
        (step, *row)
        for step, table_prefixes in steps
        for row in old
        if row[0].startswith(table_prefixes)
    ]
    expected += [
        (step, *row) for step in (6, 7) for row in new if row[0].startswith("pond")
    ]
    assert result.num_rows == len(expected) + 1
    assert_same_rows(
        [row for row in collect_tuples(result) if row[:2] != (7, "totals_report")],
        expected,
        2,
    )


@parametrize_query("suspicious_claims")
def test_inflated_claims_are_flagged(result, world):
    scored_claims = {
        (kind, num): (score, flags)
        for kind, num, _, _, score, flags in collect_tuples(result)
    }
    assert sorted(scored_claims) == sorted(
        (row.kind, row.num) for row in world.after().register
    )
    score, flags = scored_claims["house", "VHOUSE1"]
    assert {
        "floors_added",
        "transferred_to_larger_household",
        "taller_than_neighbours",
    } <= set(flags)
    assert "household_enlarged" not in flags
    assert sum(
        other_score > score for other_score, _ in scored_claims.values()
    ) < 0.05 * len(scored_claims)
    assert "type_upgraded" in scored_claims["field", "half-up"][1]
    assert "type_upgraded" not in scored_claims["field", "kept"][1]


@parametrize_query("type_imputation")
def test_imputes_valid_type_for_every_mapped_record(result, world):
    expected = [
        (*key, world.price(record).type_code)
        for key, record in world.records.items()
        if key in world.shapes
    ]
    assert_same_rows(collect_tuples(result.drop_columns("predicted_type")), expected, 2)
    assert {kind for kind, *_ in expected} == set(KINDS)
    assert all(
        (kind, predicted) in world.prices
        for kind, _, _, predicted in collect_tuples(result)
    )


@parametrize_query("section_cost_model")
def test_cost_model_labels_match_land_cost_per_section(result, world):
    def compute_land_cost(road):
        return sum_non_null(
            (
                row.area_money
                for row in world.register_with([road])
                if row.kind != "house"
            ),
            0.0,
        )

    assert_same_rows(
        collect_tuples(result.drop_columns("predicted_cost")),
        [(r.gid, compute_land_cost(r)) for r in world.roads],
        1,
    )
    assert all(0 <= cost < math.inf for cost in result["predicted_cost"].to_pylist())


@parametrize_query("resettlement_sites")
def test_displaced_households_are_located_at_first_mapped_house(result, world):
    houses_by_owner = answers.group_shapes_by_owner(
        world, answers.filter_by_kind(world.shapes.values(), "house")
    )
    expected_locations = []
    for owner_id in {
        row[0] for row in answers.displaced_households(world)
    } & houses_by_owner.keys():
        x0, y0, x1, y1 = min(houses_by_owner[owner_id], key=lambda shape: shape.num).box
        expected_locations.append((owner_id, (x0 + x1) / 2, (y0 + y1) / 2))
    assert_same_rows(
        collect_tuples(result.select(["owner_id", "x", "y"])), expected_locations, 1
    )
    assert set(result["site"].to_pylist()) == set(
        range(1, math.ceil(len(expected_locations) / 50) + 1)
    )
