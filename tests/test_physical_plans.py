"""Test the physical plans of the highest-volume queries."""

import re

import pytest

from wayleave.operators import cover
from wayleave.plans import layers, owners, roadside
from wayleave.plans.corridor import build_planned_corridor
from wayleave.plans.registers import build_registers
from wayleave.sources.registry import Registry


@pytest.fixture
def registry(spark, village):
    return Registry.open(spark, village)


@pytest.fixture
def explained(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(cover, "BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def spatial_join(registry):
    return build_planned_corridor(registry).intersect(
        layers.get_valid_outlines(registry).select("kind", "gid", layers.shape())
    )


def test_large_inputs_avoid_broadcasts_nested_loops_and_single_partitions(
    registry, explained, nothing_is_small
):
    plan = explained(spatial_join(registry)) + explained(
        owners.amounts_due(build_registers(registry), registry.owners)
    )
    assert not re.search(
        "Broadcast|NestedLoop|Cartesian|SinglePartition|EvalPython", plan
    )
    assert plan.count("MapInArrow") == 1


def test_small_corridor_uses_broadcast_join_on_cell_keys(registry, explained):
    assert re.search(
        r"BroadcastHashJoin \[cell_x#\d+L, cell_y#\d+L\]",
        explained(spatial_join(registry)),
    )


def test_unused_columns_are_pruned_and_width_filter_is_pushed_down(registry, explained):
    plan = explained(spatial_join(registry)) + explained(
        build_registers(registry).select("num", "sum_money")
    )
    assert not re.search("address|route", plan)
    assert "GreaterThanOrEqual(width,2)" in plan


def test_parcel_numbers_are_partially_deduplicated_before_shuffle(registry, explained):
    assert re.search(
        "WindowGroupLimit .*Partial", explained(layers.shape_measures(registry))
    )


def test_chainage_schedule_runs_entirely_in_jvm(registry, explained):
    assert not re.search(
        "Arrow|Python|NestedLoop|Cartesian",
        explained(roadside.chainage_schedule(registry)),
    )


@pytest.fixture
def small_skew(spark, nothing_is_small):
    """Lower the AQE thresholds so a partition of a few kilobytes can count as skewed."""
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        "spark.sql.shuffle.partitions": "32",
    }
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_skewed_building_and_owner_keys_are_split_across_tasks(
    spark, registry, explained, small_skew
):
    records_df = spark.range(0, 60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, concat('TOWER-', md5(string(id))), lpad(id, 6, '0')) AS num",
        "if(id % 3 < 2, 'V7', string(id)) AS owner_id",
        "1 AS floors",
        "'V' AS type_code",
    )
    house_registry = Registry(
        spark,
        lambda name: records_df if name == "house_records" else registry.table(name),
        ("house",),
    )
    register_df = build_registers(
        house_registry, records_df.selectExpr("'house' AS kind", "num")
    )
    assert register_df.toArrow().num_rows == 60_000
    skew_joins = [
        line for line in explained(register_df).splitlines() if "skew=true" in line
    ]
    assert any("lot#" in line for line in skew_joins)
    assert any("recorded_owner#" in line for line in skew_joins)
