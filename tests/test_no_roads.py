"""Test that a plan without usable roads has no takings but still returns fixed rows such as grand totals."""

import pytest

from tests.brute.answers import REFERENCE_QUERIES
from tests.brute.world import ReferenceRegistry
from tests.compare import assert_same_rows, collect_tuples
from tests.village import ROADS, VILLAGE

SQL_QUERIES = [
    "compensation_run",
    "budget_rollup",
    "widening_scenarios",
    "corridor_area",
    "owner_statements",
]
ITERATIVE_QUERIES = [
    "affordable_widening",
    "field_access_hops",
    "owner_taken_land",
    "road_networks",
]
OTHER_EXPECTED_ROWS = {
    "approx_owners_affected": [("all", None, 0, 0)],
    "least_cost_alignment": [],
    "resettlement_sites": [],
}


@pytest.fixture(scope="module")
def folder(make_tables):
    return make_tables(
        {**VILLAGE, "road": [road for road in ROADS if road["route"] == "VG"]}
    )


@pytest.mark.parametrize("name", SQL_QUERIES + ITERATIVE_QUERIES)
def test_rows_match_brute_force(name, results, folder):
    reference_query, key_columns = REFERENCE_QUERIES[name]
    assert_same_rows(
        collect_tuples(results[name].result()),
        reference_query(ReferenceRegistry.read(folder)),
        key_columns,
    )


@pytest.mark.parametrize("name", OTHER_EXPECTED_ROWS)
def test_other_queries_return_no_rows_or_zero_totals(name, results):
    assert collect_tuples(results[name].result()) == OTHER_EXPECTED_ROWS[name]
