"""Exact and approximate aggregations of the registers for budgeting and audit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    sha2,
    when,
)

from wayleave.functions.money import sum_or_zero
from wayleave.operators.frames import union_by_name
from wayleave.operators.ordering import SlicedWindow, group_size, row_number
from wayleave.plans.corridor import build_planned_corridor, find_shape_hits
from wayleave.plans.layers import PARCEL_KEY, current_shapes, get_valid_outlines, shape
from wayleave.plans.registers import taking_group_key, record_prices, compute_takings
from wayleave.session import materialize
from wayleave.sources.registry import Registry

PERCENTILES = (10, 25, 50, 75, 90, 99)
# The sketches have a 0.8% standard error for distinct counts and at most 0.01% rank error for quantiles.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 10_000


def rollup(register_df: DataFrame) -> DataFrame:
    """Roll up totals by district, kind and type. `depth` is the number of dimensions a row is grouped by."""
    dimensions = ["district", "kind", "type_code"]
    return (
        _with_null_row(register_df)
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            count("num").alias("takings"),
            (count("num") - count("sum_money")).alias("unpriced"),
            count_distinct("owner_id").alias("owners"),
            *(F.sum(name).alias(name) for name in ("area", "area_money", "sum_money")),
        )
        .where("takings > 0 OR depth = 0")
        .select(
            "depth",
            *dimensions,
            "takings",
            "unpriced",
            "owners",
            "area",
            "area_money",
            "sum_money",
        )
    )


def building_takings(registry: Registry) -> DataFrame:
    """Summarize each taken building: shapes hit, recorded units, units taken without a direct hit, and floor area."""
    houses = registry.only("house")
    hits = materialize(find_shape_hits(houses))
    units = compute_takings(houses, hits).select(
        "lot", "num", "recorded", expr("area * floors AS floor_area")
    )
    return (
        units.join(
            hits.select(taking_group_key(), "num", lit(True).alias("hit")),
            ["lot", "num"],
            "full",
        )
        .groupBy(col("lot").alias("building"))
        .agg(
            count("hit").alias("shapes_hit"),
            count("recorded").alias("units"),
            count_if(isnull("hit")).alias("units_carried"),
            F.sum("floor_area").alias("floor_area"),
        )
    )


def audit_sample(register_df: DataFrame, sampling_interval: int = 50) -> DataFrame:
    """Return a deterministic sample of takings, stratified by kind and district.

    Selects one in `sampling_interval` rows per stratum, rounded up, choosing the lowest SHA-256 key digests.
    """
    digest = sha2(concat_ws(":", *PARCEL_KEY), 256).alias("digest")
    window = SlicedWindow(["kind", "district"], ["digest"])
    ranked_df = window.apply(
        window.slice(register_df.select(*PARCEL_KEY, "district", "sum_money", digest)),
        draw=row_number(),
        stratum_rows=group_size(),
    )
    sample_size = ceil(col("stratum_rows") / sampling_interval)
    return ranked_df.where(col("draw") <= sample_size).select(
        *PARCEL_KEY,
        "district",
        "stratum_rows",
        (col("stratum_rows") / sample_size).alias("weight"),
        "sum_money",
    )


def land_budget(registry: Registry) -> DataFrame:
    """Return the shape count and the area and list price of land inside the corridor, per kind and district.

    This early estimate needs neither owners nor outlines. Areas are computed in full, since a
    sample accurate enough for a small district would have to read nearly every parcel anyway.
    """
    intersections = build_planned_corridor(registry).intersect(
        get_valid_outlines(registry).select(*PARCEL_KEY, "gid", shape())
    )
    return (
        current_shapes(registry, "district")
        .join(
            intersections.join(record_prices(registry), PARCEL_KEY, "left"),
            [*PARCEL_KEY, "gid"],
            "left",
        )
        .groupBy("kind", "district")
        .agg(
            count("*").alias("shapes"),
            F.round(sum_or_zero("area"), 2).alias("area"),
            F.round(sum_or_zero(col("area") * col("price")), 2).alias("area_money"),
        )
    )


def owners_affected(takings_with_owners: DataFrame) -> DataFrame:
    """Count takings with a known owner and estimate distinct owners with HyperLogLog, per district and overall."""
    return (
        _with_null_row(takings_with_owners)
        .rollup("district")
        .agg(
            when(grouping_id() == 0, "district").otherwise("all").alias("scope"),
            count("owner_id").alias("takings"),
            hll_sketch_estimate(hll_sketch_agg("owner_id", _SKETCH_BITS)).alias(
                "owners"
            ),
        )
        .where("takings > 0 OR scope = 'all'")
        .select("scope", "district", "takings", "owners")
    )


def payment_quantiles(register_df: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the amounts due, per kind and for 'all', using a mergeable sketch."""
    quantiles = percentile_approx(
        "sum_money", [pct / 100 for pct in PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        register_df.where("sum_money IS NOT NULL")
        .rollup("kind")
        .agg(
            count("*").alias("payments"),
            map_from_arrays(lit(list(PERCENTILES)), quantiles).alias("amounts"),
        )
        .select(
            coalesce("kind", lit("all")).alias("kind"),
            "payments",
            explode("amounts").alias("pct", "amount"),
        )
        .select("kind", "pct", "payments", "amount")
    )


def _with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so a rollup of empty input still has a grand total. The aggregates ignore the nulls."""
    return union_by_name([df, df.sparkSession.range(0, 1, numPartitions=1).select()])
