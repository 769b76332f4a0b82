"""Queries for budgets, audits, route costs and alternative scenarios."""

from pyspark.sql import DataFrame, SparkSession

from wayleave.plans import budget, parcels, routes
from wayleave.plans.registers import build_registers
from wayleave.sources.registry import Registry


def budget_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the budget by district, kind and type, with subtotals and a grand total."""
    return budget.rollup(build_registers(Registry.open(spark, folder)))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic two percent sample of takings, stratified by district and kind, with weights."""
    return budget.audit_sample(build_registers(Registry.open(spark, folder)))


def route_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the takings and cost of each route if built in isolation."""
    return routes.route_costs(Registry.open(spark, folder))


def route_cost_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate costs across routes so that the shares sum to the total cost."""
    return routes.route_cost_shares(Registry.open(spark, folder))


def widening_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Compare land taken, affected households and cost across five road widths."""
    return routes.widening_scenarios(Registry.open(spark, folder))


def route_shift_options(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate whether shifting each route by 25 metres would reduce house takings or cost."""
    return routes.route_shift_options(Registry.open(spark, folder))


def affordable_widening(spark: SparkSession, folder: str) -> DataFrame:
    """Find the maximum widening of each route within a 35 percent cost contingency."""
    return routes.affordable_widening(Registry.open(spark, folder))


def land_value_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the value of all land and houses on a 100 metre grid."""
    return parcels.land_value_grid(Registry.open(spark, folder))


def least_cost_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Find the least-cost path through the land value grid between each route's endpoints."""
    return routes.least_cost_alignment(Registry.open(spark, folder))
