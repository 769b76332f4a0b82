"""Test claim risks learned from audits and the repair of geometries traced from paper maps."""

from statistics import fmean, median

import pytest
from pyspark.sql.functions import count

from tests.compare import collect_tuples
from tests.village import rows_with_gids, make_rectangular_plot
from wayleave.plans import claims, repair
from wayleave.sources.registry import Registry, read_evidence
from wayleave.sources.schemas import EVIDENCE_SCHEMAS


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize("name", ["claim_risks"])
def test_risks_meet_auc_and_calibration_targets_on_held_out_findings(name, results):
    rows = results[name].result().to_pylist()
    assert len({(row["kind"], row["num"]) for row in rows}) == len(rows)
    assert all(0 <= row["risk"] <= 1 for row in rows)
    eval_rows = [row for row in rows if row["held_out"] and row["finding"] is not None]
    positive_risks, negative_risks = (
        [row["risk"] for row in eval_rows if row["finding"] == label]
        for label in (True, False)
    )
    assert (
        fmean(
            positive > negative
            for positive in positive_risks
            for negative in negative_risks
        )
        >= 0.9
    )
    assert fmean(positive_risks + negative_risks) == pytest.approx(
        len(positive_risks) / len(eval_rows), abs=0.03
    )


@pytest.mark.parametrize("name", ["traced_field_repair"])
def test_repaired_tracings_match_surveyed_fields(name, results, spark, folder):
    rows = results[name].result().to_pylist()
    traced_keys = (
        read_evidence(spark, folder, "field_tracings").select("num").dropna().distinct()
    )
    assert sorted((row["num"],) for row in rows) == sorted(collect_tuples(traced_keys))
    assert all((row["area"] is None) == (row["refusal"] is not None) for row in rows)
    agreements = [row["agreement"] for row in rows if row["agreement"] is not None]
    assert (
        len(agreements) > 0.9 * len(rows)
        and median(agreements) > 0.99
        and max(agreements) <= 1 + 1e-9
    )


@pytest.mark.parametrize("name", ["claim_risks"])
def test_held_out_findings_are_excluded_from_training(name, results, spark, folder):
    held_out = (
        spark.createDataFrame(results[name].result())
        .where("held_out")
        .select("kind", "num")
    )
    audits = read_evidence(spark, folder, "claim_audits").join(
        held_out, ["kind", "num"], "left_semi"
    )
    risks = claims.claim_risks(
        Registry.open(spark, folder),
        read_evidence(spark, folder, "claim_changes"),
        audits,
    )
    num_findings, num_predictions = risks.agg(count("finding"), count("risk")).first()
    assert num_findings > 100 and num_predictions == 0


def test_finding_comes_from_latest_completed_audit(spark):
    audit_rows = [
        (1, "field", "a", True),
        (2, "field", "a", False),
        (3, "field", "a", None),
        (4, "pond", "a", None),
    ]
    audits = spark.createDataFrame(audit_rows, EVIDENCE_SCHEMAS["claim_audits"])
    assert collect_tuples(claims.get_latest_findings(audits)) == [("field", "a", False)]


def test_agreement_matches_hand_computed_values(spark, make_tables):
    surveyed = [
        ("moved", None, make_rectangular_plot(0, 0, 20, 10)),
        ("refused", None, make_rectangular_plot(100, 0, 110, 10)),
    ]
    traced = [
        ("moved", None, make_rectangular_plot(5, 0, 25, 10)),
        ("refused", None, None),
        ("new", None, make_rectangular_plot(200, 0, 210, 10)),
    ]
    registry, traced_registry = (
        Registry.open(
            spark,
            make_tables({"field_geom": rows_with_gids("num district geom", *shapes)}),
        )
        for shapes in (surveyed, traced)
    )
    tracings = traced_registry.table("field_geom")
    result_df = repair.repair_tracings(registry, tracings).select(
        "num", "area", "surveyed_area", "agreement"
    )
    expected = [
        ("moved", 200.0, 200.0, 0.6),
        ("new", 100.0, None, None),
        ("refused", None, 100.0, None),
    ]
    assert sorted(collect_tuples(result_df)) == expected
