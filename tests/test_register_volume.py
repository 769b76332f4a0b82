"""Test shuffle volume when valuing a small set of takings from a synthetic registry."""

import pytest

from tests.compare import collect_tuples
from tests.shuffles import shuffles
from tests.village import make_rectangular_plot
from wayleave.plans import changes, layers, registers
from wayleave.sources.registry import Registry

NUM_FIELDS = 3000


@pytest.fixture(scope="module")
def registry(spark, make_tables):
    field_nums = [str(n) for n in range(NUM_FIELDS)]
    geom = make_rectangular_plot(0, 0, 1, 1)
    tables = {
        "field_geom": [
            {"gid": gid, "num": num, "geom": geom}
            for gid, num in enumerate([*field_nums, "7"])
        ],
        "field_records": [
            {"num": num, "owner_id": f"V{num}", "type_code": "A"} for num in field_nums
        ],
        "field_type": [{"type_code": "A", "price": 3}],
        "owners": [{"owner_id": f"V{num}", "members": 2} for num in field_nums],
    }
    return Registry.open(spark, make_tables(tables)).only("field")


def test_joining_updated_prices_does_not_shuffle_takings(spark, registry):
    prices_df = changes.apply_changes(registry).prices
    takings_df = registry.records.selectExpr(
        "kind", "type_code AS recorded_type", "floors", "2D AS area"
    )
    with shuffles(spark) as shuffle_metrics:
        assert (
            collect_tuples(
                registers.with_price(takings_df, prices_df).select("area_money")
            )
            == [(6.0,)] * NUM_FIELDS
        )
    assert shuffle_metrics.rows == 0


def test_validated_layers_are_not_deduplicated_again(spark, registry):
    validated_registry = layers.with_validated_layers(registry)
    with shuffles(spark) as shuffle_metrics:
        current = collect_tuples(
            layers.current_gids(validated_registry).select("num", "gid")
        )
        rejected = collect_tuples(
            layers.rejected_outlines(validated_registry, keys_only=True)
        )
    assert sorted(current) == sorted(
        (str(n), NUM_FIELDS if n == 7 else n) for n in range(NUM_FIELDS)
    )
    assert rejected == [("field", "7", 7, "superseded")] and shuffle_metrics.rows == 0


def test_outline_lookup_above_broadcast_threshold_avoids_full_layer_shuffle(
    spark, registry, monkeypatch
):
    monkeypatch.setattr(layers, "BROADCAST_GIDS", 0)
    keys_df = spark.createDataFrame(
        [("field", gid) for gid in range(100)], "kind string, gid long"
    )
    with shuffles(spark) as shuffle_metrics:
        actual = layers.with_outlines(keys_df, registry, "geom").collect()
    assert len(actual) == 100 and all(row.geom for row in actual)
    assert 0 < shuffle_metrics.rows < NUM_FIELDS / 2
