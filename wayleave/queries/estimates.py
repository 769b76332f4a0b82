"""Queries for approximate aggregates and model-based estimates."""

from pyspark.sql import DataFrame, SparkSession

from wayleave.plans import budget, claims, estimates
from wayleave.plans.registers import build_registers, compute_takings, with_owner
from wayleave.session import materialize
from wayleave.sources.registry import Registry, read_evidence
from wayleave.sources.schemas import LAND_KINDS
from wayleave.sources.store import Store


def approx_land_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the land area taken and its list price for each district."""
    return budget.land_budget(Registry.open(spark, folder).only(*LAND_KINDS))


def approx_owners_affected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count of affected households, per district and overall."""
    registry = Registry.open(spark, folder)
    return budget.owners_affected(
        with_owner(compute_takings(registry), registry.owners)
    )


def approx_payment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of the amounts due, per kind and overall."""
    return budget.payment_quantiles(build_registers(Registry.open(spark, folder)))


def type_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute a provisional type for each mapped record from neighbouring records."""
    return estimates.impute_types(Registry.open(spark, folder))


def section_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and publish a cost model for draft roads, and return each section's cost and out-of-fold estimate."""
    sections = materialize(estimates.section_costs(Registry.open(spark, folder)))
    Store.fresh(spark, "models").publish(
        {"section_cost_model": estimates.train_cost_model(sections)}
    )
    return estimates.cross_fit_section_costs(sections)


def suspicious_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Score each taking for signs of an inflated claim, to prioritise audits."""
    return claims.suspicious_claims(Registry.open(spark, folder))


def claim_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each claim made after the plan became known is inflated, training on audit findings."""
    claim_changes, audits = (
        read_evidence(spark, folder, name) for name in ("claim_changes", "claim_audits")
    )
    return claims.claim_risks(Registry.open(spark, folder), claim_changes, audits)
