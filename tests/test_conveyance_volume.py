"""Test the shuffle volume of conveying a single field in a synthetic layer."""

from tests.shuffles import shuffles
from tests.village import make_centre_line, make_multipolygon, ring
from wayleave.jobs.conveyance import apply_conveyance
from wayleave.sources.registry import Registry


def test_unaffected_geometries_pass_through_without_shuffle(
    spark, make_tables, store, monkeypatch
):
    geometries = [
        make_multipolygon(
            [ring(*((x, y) for x in range(101)), (100, y + 10), (0, y + 10))]
        )
        for y in range(0, 6000, 20)
    ]
    tables = {
        "field_geom": [
            {"gid": gid, "num": str(gid), "geom": geom}
            for gid, geom in enumerate(geometries)
        ],
        "road": [
            {
                "gid": 1,
                "num": "R",
                "width": 10,
                "geom": make_centre_line([(-50, 0), (150, 0)]),
            }
        ],
    }
    monkeypatch.setattr(store, "publish", lambda outputs: outputs["field_parcels"])
    parcels = apply_conveyance(Registry.open(spark, make_tables(tables)), store)
    with shuffles(spark) as shuffle_metrics:
        actual = sorted((row.piece, round(row.area)) for row in parcels.collect())
    assert actual == [(0, 1000)] * 299 + [(1, 500)]
    assert shuffle_metrics.bytes < len(geometries) * 100 * 16 / 4
