"""Test the affordable widening search on synthetic routes."""

import pytest

from tests.compare import collect_tuples
from tests.village import make_centre_line, make_rectangular_plot
from wayleave.plans import routes
from wayleave.sources.registry import Registry


def test_search_evaluates_few_widths_and_tolerates_inaccurate_estimate(
    spark, make_tables, monkeypatch
):
    y_by_route = {"even": 0, "hemmed": 1000}
    fields = [
        ("A", make_rectangular_plot(0, -99, 100, 99)),
        ("A", make_rectangular_plot(0, 970, 100, 1030)),
        ("B", make_rectangular_plot(0, 1052.5, 100, 1099)),
    ]
    tables = {
        "road": [
            {
                "gid": y,
                "num": route,
                "route": route,
                "width": 60,
                "geom": make_centre_line([(-99, y), (199, y)]),
            }
            for route, y in y_by_route.items()
        ],
        "field_geom": [
            {"gid": n, "num": str(n), "district": None, "geom": geom}
            for n, (_, geom) in enumerate(fields)
        ],
        "field_records": [
            {"num": str(n), "owner_id": None, "type_code": code}
            for n, (code, _) in enumerate(fields)
        ],
        "field_type": [
            {"type_code": code, "price": price, "type_name": code}
            for code, price in (("A", 1), ("B", 99))
        ],
    }
    evaluated_widths = []
    original_widened_costs = routes._widened_costs
    monkeypatch.setattr(
        routes,
        "_widened_costs",
        lambda *args: evaluated_widths.extend(collect_tuples(args[2]))
        or original_widened_costs(*args),
    )
    registry = Registry.open(spark, make_tables(tables))
    actual = {
        route: rest
        for route, *rest in collect_tuples(routes.affordable_widening(registry))
    }
    assert actual == {
        "even": pytest.approx([6000, 10, 8000]),
        "hemmed": pytest.approx([6000, 22, 6000]),
    }
    assert sorted(
        extra_width for route, extra_width in evaluated_widths if route == "even"
    ) == [0, 10, 11]
