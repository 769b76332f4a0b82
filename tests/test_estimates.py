"""Test model estimates for held-out accuracy and label leakage."""

from collections import Counter
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from tests.brute.world import group_by
from tests.compare import collect_tuples
from tests.village import PRICES, rows_with_gids, make_rectangular_plot, rows
from wayleave.plans import estimates
from wayleave.plans.layers import usable_roads
from wayleave.session import materialize
from wayleave.sources.registry import Registry


@pytest.fixture(scope="module")
def registry(spark, data_dir):
    return Registry.open(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def imputed(registry):
    return collect_tuples(estimates.impute_types(registry))


@pytest.fixture(scope="module")
def sections(registry):
    return materialize(estimates.section_costs(registry))


def test_imputed_types_beat_majority_class_baseline(imputed):
    for labelled in group_by(
        (row for row in imputed if row[2] is not None), lambda row: row[0]
    ).values():
        baseline_accuracy = max(
            Counter(label for _, _, label, _ in labelled).values()
        ) / len(labelled)
        assert (
            fmean(label == predicted for _, _, label, predicted in labelled)
            >= baseline_accuracy + 0.1
        )


def test_imputation_excludes_own_label(spark, make_tables):
    tables = {
        "field_geom": rows_with_gids(
            "num district geom",
            ("a", None, make_rectangular_plot(0, 0, 9, 9)),
            ("b", None, make_rectangular_plot(9, 0, 18, 9)),
        ),
        "field_records": rows(
            "num owner_id type_code", ("a", "1", "V"), ("b", "1", "V10")
        ),
        "pond_geom": rows_with_gids(
            "num district geom",
            ("a", None, make_rectangular_plot(0, 0, 9, 9)),
            ("b", None, make_rectangular_plot(9e4, 0, 1e5, 9)),
        ),
        "pond_records": rows(
            "num owner_id type_code", ("a", None, "V"), ("b", None, "unlisted")
        ),
        "field_type": PRICES,
        "pond_type": PRICES,
    }
    assert sorted(
        collect_tuples(
            estimates.impute_types(Registry.open(spark, make_tables(tables)))
        )
    ) == [
        ("field", "a", "V", "V10"),
        ("field", "b", "V10", "V"),
        ("pond", "a", "V", None),
        ("pond", "b", None, "V"),
    ]


def test_held_out_section_costs_beat_median_baseline(sections):
    predictions = collect_tuples(estimates.cross_fit_section_costs(sections))
    median_cost = median(cost for _, cost, _ in predictions)
    baseline_mae = fmean(abs(cost - median_cost) for _, cost, _ in predictions)
    assert (
        fmean(abs(cost - predicted) for _, cost, predicted in predictions)
        <= 0.8 * baseline_mae
    )


def test_route_costs_do_not_leak_into_own_estimates(sections):
    route = (
        sections.groupBy("route_key.route").count().orderBy(desc("count")).first().route
    )
    is_on_route = col("route_key.route").eqNullSafe(route)
    inflated_df = sections.withColumn(
        "land_cost", col("land_cost") * when(is_on_route, 1000).otherwise(1)
    )
    route_df = sections.where(is_on_route)
    before, after, route_only = (
        sorted(
            collect_tuples(
                estimates.cross_fit_section_costs(input_df)
                .join(route_df, "gid", "semi")
                .drop("land_cost")
            )
        )
        for input_df in (sections, inflated_df, route_df)
    )
    assert before == after
    assert {predicted for _, predicted in route_only} == {0.0}


def test_saved_model_estimates_costs_from_geometry_and_width(registry, sections, store):
    model = store.publish({"model": estimates.train_cost_model(sections)}).read("model")
    predictions = estimates.estimate_section_costs(
        model, usable_roads(registry.road).select("geom", "width")
    )
    estimated = predictions.agg(F.sum("predicted_cost")).first()[0]
    actual = sections.agg(F.sum("land_cost")).first()[0]
    assert estimated == pytest.approx(actual, rel=0.1)
