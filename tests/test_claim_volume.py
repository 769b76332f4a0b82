"""Test the shuffle volume of scoring a few claims against a synthetic registry."""

from datetime import UTC, datetime

import pytest

from tests.compare import collect_tuples
from tests.shuffles import shuffles
from tests.village import make_centre_line, make_rectangular_plot
from wayleave.plans import claims
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import EVIDENCE_SCHEMAS

NUM_FIELDS = 3000
# Geometries, records and owners each have one row per field. Resurveys, zones and baselines need several passes over them.
MAX_ROWS = 10 * NUM_FIELDS


def make_enlargement_change(owner_number: int) -> dict:
    change = {
        "change_id": owner_number,
        "entity": "owner",
        "op": "update",
        "record_key": f"V{owner_number}",
        "members": "3",
    }
    return change | dict.fromkeys(
        ["changed_at", "received_at"], datetime(2025, 1, 1, tzinfo=UTC)
    )


@pytest.fixture(scope="module")
def registry(spark, make_tables):
    field_ids = range(NUM_FIELDS)
    centre_line = make_centre_line([(-20, 5), (52, 5)])
    tables = {
        "field_geom": [
            {
                "gid": n,
                "num": str(n),
                "geom": make_rectangular_plot(20 * n, 0, 20 * n + 10, 10),
            }
            for n in field_ids
        ],
        "field_records": [
            {"num": str(n), "owner_id": f"V{n}", "type_code": "A"} for n in field_ids
        ],
        "field_type": [{"type_code": "A", "price": 3}],
        "owners": [{"owner_id": f"V{n}", "members": 2} for n in field_ids],
        "road": [{"gid": 1, "width": 10, "geom": centre_line}],
        "registry_changes": [make_enlargement_change(1)],
    }
    return Registry.open(spark, make_tables(tables))


def test_risk_prediction_shuffles_unclaimed_records_only_for_baselines(spark, registry):
    claim_changes = spark.createDataFrame(
        [make_enlargement_change(2), make_enlargement_change(70)],
        registry.changes.schema,
    )
    audit_rows = [
        (1, "field", "70", True),
        (2, "field", "unknown", True),
        (3, None, None, False),
    ]
    audits = spark.createDataFrame(audit_rows, EVIDENCE_SCHEMAS["claim_audits"])
    with shuffles(spark) as shuffle_metrics:
        risks = claims.claim_risks(registry, claim_changes, audits)
        actual = collect_tuples(
            risks.selectExpr(
                "num", "owner_id", "taken", "sum_money", "array_join(signs, ',')"
            )
        )
    assert sorted(actual) == [
        ("0", "V0", True, 306.0, ""),
        ("1", "V1", True, 309.0, ""),
        ("2", "V2", True, 309.0, "household_enlarged"),
        ("70", "V70", False, None, "household_enlarged"),
    ]
    assert 0 < shuffle_metrics.rows < MAX_ROWS + NUM_FIELDS


def test_risks_do_not_depend_on_row_order_within_partition(spark):
    columns = (
        "'field' AS kind",
        "string(id) AS num",
        "id % 3 = 0 AS finding",
        "array(id % 7 / 7D) AS features",
    )

    def predict_risks(ids_df) -> dict:
        return dict(
            collect_tuples(
                claims._with_risk(
                    ids_df.selectExpr(*columns, "false AS held_out")
                ).select("num", "risk")
            )
        )

    assert predict_risks(spark.range(0, 100, 1, 1)) == predict_risks(
        spark.range(99, -1, -1, 1)
    )


def test_scoring_shuffles_unclaimed_records_only_for_baselines(spark, registry):
    with shuffles(spark) as shuffle_metrics:
        actual = collect_tuples(
            claims.suspicious_claims(registry).selectExpr(
                "num", "sum_money", "array_join(signs, ',')"
            )
        )
    assert sorted(actual) == [
        ("0", 306.0, ""),
        ("1", 309.0, "household_enlarged"),
        ("2", 306.0, ""),
    ]
    assert 0 < shuffle_metrics.rows < MAX_ROWS
