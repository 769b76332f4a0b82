"""Suspicious claims: rule-based inflation scoring and a risk model trained on audit findings."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    crc32,
    expr,
    isnull,
    lit,
    log1p,
    max_by,
    when,
)

from wayleave.operators.frames import skew_join
from wayleave.operators.sieve import Sieve
from wayleave.plans.changes import apply_changes
from wayleave.plans.corridor import find_shape_hits
from wayleave.plans.estimates import ZONE_SIZE, grid_cell
from wayleave.plans.layers import PARCEL_KEY, current_shapes, shape_centre
from wayleave.plans.registers import is_house, prefilter_registry, build_registers
from wayleave.session import materialize, checkpoint_dataframe
from wayleave.sources.registry import Registry

# Maps each claim attribute to its two signal names: (increased by a change, outlier within its zone).
_INFLATION_SIGNALS = {
    "floors": ("floors_added", "taller_than_neighbours"),
    "price": ("type_upgraded", "dearer_than_neighbours"),
    "members": ("household_enlarged", "household_larger_than_neighbours"),
}
# The z-score threshold for flagging an outlier, and the base outlier weight applied even without an increase.
_UNUSUAL, _UNCHANGED = 2.0, 0.02
# Weights of the other signals, on the same log scale (doubling a value scores about 0.7).
_EVENT_WEIGHTS = {
    "unit_added": 0.3,
    "unmapped_unit_added": 0.5,
    "transferred_to_larger_household": 0.05,
}
# One in this many households is held out of training for model evaluation.
_HOLDOUT_ONE_IN = 5


def suspicious_claims(registry: Registry) -> DataFrame:
    """Return every taking after all changes, with an inflation `score` and its triggered signals in `signs`.

    Floors, price and household size each contribute the log ratio of their increase, weighted more
    heavily the further the new value is above other records of the same kind and zone. Household size
    is compared with the same household's previous size; transfers and new house units are separate
    signals. Types are compared at current prices, so general price rises are ignored. Scores are unbounded.
    """
    current = apply_changes(registry)
    claims = _build_claim_registers(current).select(
        *PARCEL_KEY, "owner_id", "sum_money", *_INFLATION_SIGNALS
    )
    return _with_inflation_signals(claims, registry, current).select(
        *PARCEL_KEY, "owner_id", "sum_money", "score", "signs"
    )


def get_latest_findings(audits: DataFrame) -> DataFrame:
    """Return the latest closed audit's `finding` per parcel or house unit (true if judged inflated)."""
    return (
        audits.where("inflated IS NOT NULL")
        .groupBy(*PARCEL_KEY)
        .agg(max_by("inflated", "audit_id").alias("finding"))
    )


def claim_risks(
    registry: Registry, declared_changes: DataFrame, audits: DataFrame
) -> DataFrame:
    """Predict the `risk` that an audit would find the claim inflated, for every taking and audited record.

    `declared_changes` is a change feed of declarations made after the plan became known. It is compared
    with the registry after the registry's own feed is applied. A random forest is trained on the signals
    from `suspicious_claims`, with labels from `audits` (audit_id, kind, num, inflated), excluding
    `held_out` households. `money_at_risk` (risk times amount due) can be used to prioritise further audits.

    Open and unmatched audits are ignored. Risks are null if there are no training labels.
    """
    baseline = apply_changes(registry)
    current = apply_changes(
        registry.with_tables(
            registry_changes=registry.changes.unionByName(declared_changes)
        )
    )
    takings = _build_claim_registers(current).select(
        *PARCEL_KEY, "sum_money", lit(True).alias("taken")
    )
    cases = checkpoint_dataframe(
        takings.join(get_latest_findings(audits), PARCEL_KEY, "full")
    )
    claims = (
        cases.join(
            _get_claim_attributes(prefilter_registry(cases, current)).withColumn(
                "recorded", lit(True)
            ),
            PARCEL_KEY,
            "left",
        )
        .where("taken OR recorded")
        .fillna(False, "taken")
    )
    # Split by household to avoid leakage, since a household's parcels share its member count.
    held_out = crc32(coalesce("owner_id", "num")) % _HOLDOUT_ONE_IN == 0
    output_columns = [
        *PARCEL_KEY,
        "owner_id",
        "taken",
        "sum_money",
        "signs",
        "score",
        "finding",
        "held_out",
    ]
    scored_claims = _with_inflation_signals(claims, baseline, current).withColumn(
        "held_out", held_out
    )
    predictions = _with_risk(
        materialize(scored_claims.select(*output_columns, _features()))
    )
    return predictions.select(
        *output_columns, "risk", (col("risk") * col("sum_money")).alias("money_at_risk")
    )


def _build_claim_registers(registry: Registry) -> DataFrame:
    """Build the registers after prefiltering the registry to the affected records and owners."""
    hits = find_shape_hits(registry)
    return build_registers(prefilter_registry(hits, registry), hits)


def _with_inflation_signals(
    claims: DataFrame, baseline: Registry, current: Registry
) -> DataFrame:
    """Add `_rise` and `_excess` columns for each claim attribute, plus the derived `score` and `signs`.

    Only the zone statistics need every record. Other inputs are prefiltered by the claims before the shuffle.
    """
    claims = checkpoint_dataframe(claims)
    baseline_owners = baseline.owners.selectExpr(
        "owner_id", "members AS holder_members"
    )
    baseline_records = prefilter_registry(claims, baseline).records.join(
        current.prices, ["kind", "type_code"], "left"
    )
    baseline_records = baseline_records.join(
        baseline_owners, "owner_id", "left"
    ).selectExpr(
        *PARCEL_KEY,
        "floors AS old_floors",
        "price AS old_price",
        "owner_id AS holder",
        "holder_members",
        "true AS existed",
    )
    zones = checkpoint_dataframe(
        current_shapes(
            current, *shape_centre(), grid_cell(ZONE_SIZE).alias("zone")
        ).select(*PARCEL_KEY, "zone")
    )
    zone_stats = (
        _get_claim_attributes(current)
        .join(zones, PARCEL_KEY)
        .groupBy("kind", "zone")
        .agg(*(_moments(name) for name in _INFLATION_SIGNALS))
    )
    enriched_claims = (
        claims.join(baseline_records, PARCEL_KEY, "left")
        .join(Sieve.of(claims, PARCEL_KEY).passing(zones), PARCEL_KEY, "left")
        .join(
            baseline.owners.selectExpr("owner_id", "members AS old_members"),
            "owner_id",
            "left",
        )
        .transform(skew_join, zone_stats, ["kind", "zone"], "left")
        .withColumns(
            {f"{name}_excess": _positive_z_score(name) for name in _INFLATION_SIGNALS}
        )
        .withColumns(
            {f"{name}_rise": _log_increase(name) for name in _INFLATION_SIGNALS}
        )
    )
    score, signals = lit(0.0), []
    for name, (increase_signal, outlier_signal) in _INFLATION_SIGNALS.items():
        log_increase = col(f"{name}_rise")
        z_score = col(f"{name}_excess")
        score += log_increase + (log_increase + _UNCHANGED) * log1p(z_score)
        signals += [
            when(log_increase > 0, increase_signal),
            when(z_score >= _UNUSUAL, outlier_signal),
        ]
    is_new_unit = is_house() & isnull("existed")
    event_conditions = (
        is_new_unit,
        is_new_unit & isnull("zone"),
        expr("owner_id != holder AND members > holder_members"),
    )
    for (signal, weight), condition in zip(
        _EVENT_WEIGHTS.items(), event_conditions, strict=True
    ):
        score += when(condition, weight).otherwise(0.0)
        signals.append(when(condition, signal))
    return enriched_claims.withColumns(
        {"score": F.round(score, 3), "signs": array_compact(array(*signals))}
    )


def _features() -> Column:
    """Build a claim's feature array, excluding the parcel number, owner ID and audit finding."""
    metrics = [
        col(f"{name}_{metric}")
        for name in _INFLATION_SIGNALS
        for metric in ("rise", "excess")
    ]
    deltas = [expr(f"double({name}) - old_{name}") for name in ("floors", "members")]
    flags = [
        col("taken"),
        is_house(),
        *(array_contains("signs", signal) for signal in _EVENT_WEIGHTS),
    ]
    features = [col("score"), *metrics, *deltas, *flags]
    return array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    ).alias("features")


def _with_risk(claims: DataFrame) -> DataFrame:
    """Fit a random forest to the findings and add the predicted `risk`. Tree depth bounds the broadcast model size."""
    claims = claims.withColumns(
        {
            "features": array_to_vector("features"),
            "label": col("finding").cast("double"),
        }
    )
    training_data = claims.where("finding IS NOT NULL AND NOT held_out")
    if training_data.isEmpty():
        return claims.withColumn("risk", lit(None).cast("double"))
    regressor = RandomForestRegressor(
        predictionCol="risk", numTrees=40, maxDepth=7, minInstancesPerNode=5, seed=0
    )
    # Bootstrap sampling depends on row order, so sort rather than rely on the order from upstream joins.
    return regressor.fit(training_data.sortWithinPartitions(*PARCEL_KEY)).transform(
        claims
    )


def _get_claim_attributes(registry: Registry) -> DataFrame:
    """Return each record's matched owner and the floors, price and household size used for compensation."""
    owners = registry.owners.withColumn("matched", col("owner_id"))
    enriched_records = registry.records.join(
        registry.prices, ["kind", "type_code"], "left"
    ).join(owners, "owner_id", "left")
    return enriched_records.select(
        *PARCEL_KEY, col("matched").alias("owner_id"), *_INFLATION_SIGNALS
    )


def _log_increase(name: str) -> Column:
    """Return a column's log-scale increase, or 0 if it did not increase or has no previous value."""
    return expr(
        f"greatest({_log_value_sql(name)} - {_log_value_sql(f'old_{name}')}, 0D)"
    )


def _log_value_sql(name: str) -> str:
    """Build SQL to log-transform a column so that one extreme value cannot mask other outliers in its zone."""
    return f"log1p(if({name} < 0, 0, {name}))"


def _moments(name: str) -> Column:
    log_value = _log_value_sql(name)
    return expr(
        f"struct(count({log_value}) AS n, sum({log_value}) AS sum, sum(pow({log_value}, 2)) AS squares) AS {name}_norm"
    )


def _positive_z_score(name: str) -> Column:
    """Return the leave-one-out z-score within the zone, or 0 if it is negative or there are no other records."""
    log_value = _log_value_sql(name)
    peer_count = f"({name}_norm.n - 1)"
    mean = f"try_divide({name}_norm.sum - {log_value}, {peer_count})"
    variance = f"try_divide({name}_norm.squares - pow({log_value}, 2), {peer_count}) - pow({mean}, 2)"
    # The variance floor prevents small differences from producing extreme z-scores in uniform zones.
    return expr(
        f"greatest(({log_value} - {mean}) / sqrt(greatest({variance}, 0.04D)), 0D)"
    )
