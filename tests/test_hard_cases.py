"""Test synthetic edge cases: invalid geometries, extreme coordinates, duplicate shapes and inflated claims."""

import math
from dataclasses import replace
from datetime import datetime

import pytest

from tests.compare import collect_tuples
from tests.village import (
    box,
    make_centre_line,
    make_multipolygon,
    make_rectangular_plot,
    ring,
)
from wayleave.plans import claims, layers, parcels, repair
from wayleave.plans.changes import apply_changes
from wayleave.plans.corridor import deduplicate_strips, find_section_hits
from wayleave.plans.faults import record_faults
from wayleave.plans.registers import build_registers
from wayleave.sources.registry import Registry

ROAD = {
    "gid": 1,
    "num": "R",
    "route": "R",
    "width": 10,
    "geom": make_centre_line([(-50, 0), (50, 0)]),
}


def make_layer_rows(*shapes):
    return [
        {"gid": gid, "num": num, "district": None, "geom": geom}
        for gid, (num, geom) in enumerate(shapes)
    ]


def test_repair_adds_no_spurious_area_and_snaps_edge_gaps(spark, make_tables):
    invalid_ring = [(0, 0), (math.nan, 0), (math.nan, 9), (0, 0)]
    fields = make_layer_rows(
        ("hole only", make_multipolygon([invalid_ring, box(2, 2, 5, 5)])),
        (
            "one part",
            make_multipolygon([invalid_ring, box(12, 2, 15, 5)], [box(20, 0, 30, 10)]),
        ),
        ("sound", make_rectangular_plot(100, 0, 200, 100)),
        (
            "sound",
            make_multipolygon([ring((100, 0), (200, 0), (math.nan, 100), (100, 100))]),
        ),
        ("straight", make_rectangular_plot(300, 0, 400, 100)),
        ("beside", make_rectangular_plot(400.03, 40, 420, 60)),
        ("ditch", make_rectangular_plot(280, 40, 299.5, 60)),
    )
    repaired = repair.repair_layers(
        Registry.open(spark, make_tables({"field_geom": fields})).only("field")
    )
    actual = {
        row.num: (row.repairs, row.area and round(row.area, 4), row.refusal)
        for row in repaired.collect()
    }
    assert actual == {
        "hole only": ([], None, "bad_point"),
        "one part": (["dropped_points", "dropped_ring"], 100.0, None),
        "sound": ([], 10_000.0, None),
        "straight": (["snapped_edge"], 10_001.8, None),
        "beside": ([], 399.4, None),
        "ditch": ([], 390.0, None),
    }


def test_overlaps_are_complete_with_extreme_coordinates(spark, make_tables):
    fields = make_layer_rows(
        ("near", make_rectangular_plot(0, 0, 10, 20)),
        ("east", make_rectangular_plot(5, 0, 1e12, 10)),
        ("both ways", make_rectangular_plot(-1e11, 8, 1e11, 12)),
        ("tall", make_rectangular_plot(1e6, -1e12, 1e6 + 10, 1e12)),
        ("north", make_rectangular_plot(-30, 100, -20, 1e11)),
        ("north too", make_rectangular_plot(-25, 1e10, -10, 1e12)),
    )
    overlaps = parcels.shape_overlaps(
        Registry.open(spark, make_tables({"field_geom": fields, "road": [ROAD]}))
    )
    assert {
        (row.num_a, row.num_b): (row.area, row.corridor_area)
        for row in overlaps.collect()
    } == {
        ("east", "near"): pytest.approx((50, 25)),
        ("both ways", "near"): pytest.approx((40, 0)),
        ("both ways", "east"): pytest.approx((2e11 - 10, 0), abs=0.01),
        ("both ways", "tall"): pytest.approx((40, 0), abs=0.01),
        ("east", "tall"): pytest.approx((100, 0), abs=0.01),
        ("north", "north too"): pytest.approx((4.5e11, 0)),
    }


def test_faults_are_unchanged_when_gids_exceed_broadcast_limit(
    spark, village, monkeypatch
):
    broadcast_result = collect_tuples(record_faults(Registry.open(spark, village)))
    monkeypatch.setattr(layers, "BROADCAST_GIDS", 0)
    assert sorted(
        collect_tuples(record_faults(Registry.open(spark, village)))
    ) == sorted(broadcast_result)


def test_duplicate_roads_are_overlaid_once(spark, make_tables):
    fields = make_layer_rows(
        *((f"F{n}", make_rectangular_plot(0, 0, 10, 20)) for n in range(40))
    )
    roads = [{**ROAD, "gid": gid} for gid in range(40)]
    registry = Registry.open(spark, make_tables({"field_geom": fields, "road": roads}))
    assert find_section_hits(registry, deduplicate_strips(registry.road)).count() == 40


def test_injected_inflated_claims_rank_in_top_decile(spark, data_dir):
    base_registry = Registry.open(spark, str(data_dir / "sf0.01"))
    current_registry = apply_changes(base_registry)
    takings = (
        build_registers(current_registry)
        .where("sum_money > 0")
        .orderBy("kind", "num")
        .collect()
    )
    owner_ids = [row.owner_id for row in takings]
    top_owner_id = max(set(owner_ids), key=owner_ids.count)
    max_price_type = (
        current_registry.prices.where("kind = 'field' AND price IS NOT NULL")
        .orderBy("price")
        .tail(1)[0]
    )
    houses = [
        row
        for row in takings
        if row.kind == "house" and 0 < row.floors < 4 and row.owner_id != top_owner_id
    ]
    fields = [
        row
        for row in takings
        if row.kind == "field"
        and 2 * row.price < max_price_type.price
        and row.owner_id != top_owner_id
    ]
    small_household_rows = [
        row
        for row in takings
        if owner_ids.count(row.owner_id) == 1 and 0 < row.members < 6
    ][:8]

    def make_record_change(row, **overrides):
        values = {
            "owner_id": row.owner_id,
            "type_code": row.type_code,
            "floors": row.floors and str(row.floors),
        }
        return {"entity": row.kind, "record_key": row.num, **values, **overrides}

    injected = [
        make_record_change(row, floors=str(row.floors + 3)) for row in houses[:40:5]
    ]
    injected += [
        make_record_change(row, type_code=max_price_type.type_code)
        for row in fields[:40:5]
    ]
    injected += [
        make_record_change(row, record_key=f"{row.num[:6]}X{n}")
        for n, row in enumerate(houses[2:40:5])
    ]
    injected_keys = {
        (change["entity"], change["record_key"]) for change in injected
    } | {(row.kind, row.num) for row in small_household_rows}
    injected += [
        {"entity": "owner", "record_key": row.owner_id, "members": str(row.members + 7)}
        for row in small_household_rows
    ]
    largest_household = (
        base_registry.owners.intersect(current_registry.owners)
        .where("members < 20")
        .orderBy("members", "owner_id")
        .tail(1)[0]
    )
    unchanged_nums = {
        row.num
        for row in base_registry.only("field")
        .records.intersect(current_registry.only("field").records)
        .collect()
    }
    transferred_field = next(
        row
        for row in fields[41:]
        if row.num in unchanged_nums
        and row.members < 4
        and row not in small_household_rows
    )
    injected.append(
        make_record_change(transferred_field, owner_id=largest_household.owner_id)
    )
    rows = [
        {"change_id": -n, "op": "update", "changed_at": datetime(2026, 2, 1), **change}
        for n, change in enumerate(injected)
    ]
    changes_df = base_registry.changes.union(
        spark.createDataFrame(rows, base_registry.changes.schema)
    )
    registry = replace(
        base_registry,
        table=lambda name: (
            changes_df if name == "registry_changes" else base_registry.table(name)
        ),
    )

    scored = sorted(
        claims.suspicious_claims(registry).collect(), key=lambda row: -row.score
    )
    top_decile = scored[: len(scored) // 10]
    assert len(injected_keys) >= 30 and len(
        injected_keys & {(row.kind, row.num) for row in top_decile}
    ) >= 0.9 * len(injected_keys)
    assert sum(row.owner_id == top_owner_id for row in scored[:50]) <= 12
    signs = next(
        row.signs
        for row in scored
        if (row.kind, row.num) == ("field", transferred_field.num)
    )
    assert (
        "transferred_to_larger_household" in signs and "household_enlarged" not in signs
    )


def test_near_duplicate_shapes_are_repaired_without_pairwise_overlay(
    spark, make_tables, monkeypatch
):
    num_shapes = 70
    overlay_row_counts = []
    original_overlay = repair.overlay

    def spy_overlay(df, window, **measures):
        overlay_row_counts.append(df.count())
        return original_overlay(df, window, **measures)

    monkeypatch.setattr(repair, "SHAPES_PAIRED_PER_CELL", 8)
    for module in (repair, parcels):
        monkeypatch.setattr(module, "overlay", spy_overlay)
    near_duplicates = [
        (
            f"pile-{n}",
            make_rectangular_plot(20 + n / 4, 20 + n / 4, 60 + n / 4, 60 + n / 4),
        )
        for n in range(num_shapes)
    ]
    fields = make_layer_rows(
        *near_duplicates,
        ("first", make_rectangular_plot(520, 20, 540, 40)),
        ("second", make_rectangular_plot(530, 30, 550, 50)),
    )
    repaired = repair.repair_layers(
        Registry.open(spark, make_tables({"field_geom": fields}))
    )
    expected = {num: 40**2 - 39.75**2 for num, _ in near_duplicates} | {
        "pile-0": 1600,
        "first": 400,
        "second": 300,
    }
    assert dict(collect_tuples(repaired.select("num", "area"))) == pytest.approx(
        expected
    )
    assert sum(overlay_row_counts) < 5 * num_shapes
