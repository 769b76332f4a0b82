"""Test topology repair on a synthetic map where few boundaries need repairing."""

import math

import pytest

from tests.shuffles import shuffles
from tests.village import make_multipolygon, make_rectangular_plot, ring
from wayleave.plans import repair
from wayleave.sources.registry import Registry


def run_repair(spark, make_tables, shapes: dict) -> dict:
    fields = [
        {"gid": gid, "num": num, "district": None, "geom": shapes[num]}
        for gid, num in enumerate(shapes)
    ]
    rows = repair.repair_layers(
        Registry.open(spark, make_tables({"field_geom": fields})).only("field")
    ).collect()
    return {row.num: (row.repairs, round(row.area, 4)) for row in rows}


def test_isolated_vertices_are_not_shuffled_individually(spark, make_tables):
    angles = [n * math.tau / 200 for n in range(200)]
    vertices = [(20 * math.cos(angle), 20 * math.sin(angle)) for angle in angles]
    discs = {
        str(n): make_multipolygon([ring(*((50 * n + x, y) for x, y in vertices))])
        for n in range(30)
    }
    with shuffles(spark) as shuffle_metrics:
        actual = run_repair(spark, make_tables, discs)
    assert actual == dict.fromkeys(
        discs, ([], round(100 * 20**2 * math.sin(angles[1]), 4))
    )
    assert shuffle_metrics.rows < len(discs) * len(angles) / 4


@pytest.mark.parametrize("paired", [512, 1])
def test_boundaries_are_snapped_across_cells_and_in_dense_cells(
    spark, make_tables, monkeypatch, paired
):
    monkeypatch.setattr(repair, "SHAPES_PAIRED_PER_CELL", paired)
    shapes = {
        "wide": make_rectangular_plot(-900, -900, 249.99, 900),
        "beside": make_rectangular_plot(250.02, 40, 270, 60),
        "first": make_rectangular_plot(490, 490, 499.99, 499.99),
        "diagonal": make_rectangular_plot(500.01, 500.01, 510, 510),
    }
    actual = run_repair(spark, make_tables, shapes)
    assert {num: repairs for num, (repairs, _) in actual.items() if repairs} == {
        "wide": ["snapped_edge"],
        "diagonal": ["snapped"],
    }
    assert actual["wide"][1] == pytest.approx(1149.99 * 1800 + 0.03 * 910, abs=1e-3)
