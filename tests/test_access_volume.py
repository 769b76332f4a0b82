"""Test the shuffle volume of building adjacency links between synthetic fields."""

from tests.shuffles import shuffles
from tests.village import make_rectangular_plot
from wayleave.plans import farms
from wayleave.sources.registry import Registry


def test_edges_are_shuffled_once_and_coincident_fields_are_still_linked(
    spark, make_tables
):
    plots = [
        make_rectangular_plot(20 * n, 0, 20 * n + 10, 10) for n in [0, 0, *range(500)]
    ]
    fields = [
        {"gid": gid, "num": str(gid), "geom": geom} for gid, geom in enumerate(plots)
    ]
    layer = Registry.open(spark, make_tables({"field_geom": fields})).table(
        "field_geom"
    )
    with shuffles(spark) as shuffle_metrics:
        links = farms._build_adjacency_links(
            layer.selectExpr("num AS node", "geom")
        ).collect()
    assert sorted((link.node, link.length) for link in links) == sorted(
        [("0", 1), ("1", 1), ("2", 1)] * 4
    )
    assert shuffle_metrics.rows < 1.25 * 4 * len(plots)
