"""Impute missing types and estimate the cost of proposed roads from nearby data.

The models are tables of counts and sums trained by aggregation. Leave-one-out predictions subtract
a record's or route's own contribution instead of refitting the model.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wayleave.functions.geometry import path_length, whole_area
from wayleave.operators.frames import skew_join
from wayleave.plans.corridor import deduplicate_strips, find_section_hits
from wayleave.plans.layers import (
    PARCEL_KEY,
    current_shapes,
    half_width,
    shape_centre,
    usable_roads,
)
from wayleave.plans.registers import is_house, taking_group_key, record_prices
from wayleave.session import materialize
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import LAND_KINDS

# Grid cell sizes, in metres, for type voting. Each size uses two grids offset by half a cell.
_VOTING_CELL_SIZES = (80, 160, 320)
_VOTE_SCALE = 1_000_000
# Side length, in metres, of the zones used to estimate land rates and compare claims.
ZONE_SIZE = 500.0
# Strip area, in square metres, at which a zone's own rate and the global rate have equal weight.
_ZONE_PRIOR_WEIGHT = 5_000.0


def impute_types(registry: Registry) -> DataFrame:
    """Return each mapped record's `known_type` and a `predicted_type` chosen by leave-one-out voting.

    Each record belongs to several voting groups: grid cells, its owner's holdings, its building, and
    nearby shapes with the same area bucket and floor count. Each group votes for its most frequent known type.
    """
    known_types = registry.prices.selectExpr(
        "kind", "type_code", "type_code AS known_type"
    )
    records = materialize(
        registry.records.join(
            current_shapes(registry, whole_area().alias("area"), *shape_centre()),
            PARCEL_KEY,
        )
        .join(known_types, ["kind", "type_code"], "left")
        .select(*PARCEL_KEY, "known_type", _voting_groups().alias("circles"))
    )
    memberships = records.select(
        *PARCEL_KEY, "known_type", explode("circles").alias("circle")
    )
    group_votes = _leave_one_out_votes(
        skew_join(
            memberships,
            _count_types_by_group(memberships, "circle").hint("merge"),
            ["circle"],
        )
    )
    # All records of a kind form a fallback group. Its counts are one row per kind, small enough to broadcast.
    fallback_votes = _leave_one_out_votes(
        records.join(broadcast(_count_types_by_group(records, "kind")), "kind")
    )
    predictions = (
        group_votes.union(fallback_votes)
        .groupBy(*PARCEL_KEY, "candidate")
        .agg(F.sum("vote").alias("votes"))
        .groupBy(*PARCEL_KEY)
        .agg(expr("min_by(candidate, struct(-votes, candidate)) AS predicted_type"))
    )
    return records.drop("circles").join(predictions, PARCEL_KEY, "left")


def section_costs(registry: Registry) -> DataFrame:
    """Build the cost model's training data: each usable road's features, `route_key` and `land_cost`."""
    land = registry.only(*LAND_KINDS)
    roads = usable_roads(registry.road)
    strips = materialize(deduplicate_strips(roads))
    costs = (
        find_section_hits(land, strips)
        .join(record_prices(land), PARCEL_KEY)
        .groupBy(col("road_gid").alias("gid"))
        .agg(expr("sum(area * price) AS land_cost"))
    )
    roads_with_costs = skew_join(
        roads,
        strips.join(costs, "gid").select("geom", "width", "land_cost"),
        ["geom", "width"],
        "left",
    )
    route_key = struct("route").alias("route_key")
    return (
        _with_features(roads_with_costs)
        .select("gid", route_key, "zone", "strip_area", "land_cost")
        .fillna(0.0, "land_cost")
    )


def train_cost_model(sections: DataFrame) -> DataFrame:
    """Train the cost model by summing land cost and strip area per zone."""
    return _sum_cost_and_area(sections, "zone", "zone")


def estimate_section_costs(model: DataFrame, roads: DataFrame) -> DataFrame:
    """Add `predicted_cost` to usable roads. Only the `geom` and `width` columns are required."""
    return (
        _with_features(roads)
        .transform(skew_join, model, ["zone"], "left")
        .withColumn(
            "predicted_cost",
            _predicted_cost(col("zone_cost"), col("zone_area"), *_global_totals(model)),
        )
        .select(*roads.columns, "predicted_cost")
    )


def cross_fit_section_costs(sections: DataFrame) -> DataFrame:
    """Return each section's `land_cost` and its leave-one-route-out `predicted_cost`."""
    model = train_cost_model(sections)
    total_cost, total_area = _global_totals(model)
    prediction = _predicted_cost(
        col("zone_cost") - col("own_cost"),
        col("zone_area") - col("own_area"),
        total_cost - col("route_cost"),
        total_area - col("route_area"),
    )
    sections_with_totals = skew_join(sections, model, ["zone"])
    for prefix, keys in (("own", ["zone", "route_key"]), ("route", ["route_key"])):
        sections_with_totals = skew_join(
            sections_with_totals, _sum_cost_and_area(sections, prefix, *keys), keys
        )
    return sections_with_totals.select(
        "gid", "land_cost", prediction.alias("predicted_cost")
    )


def grid_cell(size: float, offset: float = 0.0) -> Column:
    """Return the grid cell containing a row's `x` and `y`. `offset` shifts the grid by a fraction of the cell size."""
    return expr(
        f"struct(floor(x / {size}D + {offset}D) AS x, floor(y / {size}D + {offset}D) AS y)"
    )


def _voting_groups() -> Column:
    area_bucket = expr("floor(log2(greatest(area, 1D)))")
    groupings = [
        [grid_cell(size, offset)]
        for size in _VOTING_CELL_SIZES
        for offset in (0.0, 0.5)
    ]
    groupings.append([grid_cell(ZONE_SIZE), area_bucket, "floors"])
    group_ids = [
        xxhash64("kind", lit(index), *keys) for index, keys in enumerate(groupings)
    ]
    group_ids.append(when(isnotnull("owner_id"), xxhash64("kind", "owner_id")))
    group_ids.append(when(is_house(), xxhash64(taking_group_key())))
    return array_compact(array(*group_ids))


def _count_types_by_group(records: DataFrame, group_key: str) -> DataFrame:
    """Return each group's labelled record count and top two types. Price lists have few types, so the sort is cheap."""
    counts = (
        records.where("known_type IS NOT NULL")
        .groupBy(group_key, col("known_type").alias("candidate"))
        .count()
    )
    return counts.groupBy(group_key).agg(
        expr(
            "slice(sort_array(collect_list(struct(count, candidate)), false), 1, 2) AS leaders"
        ),
        F.sum("count").alias("voters"),
    )


def _leave_one_out_votes(records_with_counts: DataFrame) -> DataFrame:
    """Return each record's vote for its group's most frequent type, excluding its own label. Small groups get less weight."""
    top_type, runner_up = (
        f"named_struct('count', {entry}.count - int({entry}.candidate <=> known_type), 'type', {entry}.candidate)"
        for entry in ("get(leaders, 0)", "get(leaders, 1)")
    )
    vote_weight = f"best.count * {_VOTE_SCALE} div (voters + int(known_type IS NULL))"
    return (
        records_with_counts.withColumn(
            "best", expr(f"greatest({top_type}, {runner_up})")
        )
        .where("best.count > 0")
        .selectExpr(*PARCEL_KEY, "best.type AS candidate", f"{vote_weight} AS vote")
    )


def _with_features(roads: DataFrame) -> DataFrame:
    radius = half_width(roads).cast("double")
    middle_vertex = "flatten(geom.lines)[int(size(flatten(geom.lines)) / 2)]"
    roads_with_coords = roads.withColumns(
        {axis: expr(f"{middle_vertex}.{axis}") for axis in "xy"}
    )
    strip_area = 2 * radius * path_length("geom.lines") + math.pi * radius * radius
    return roads_with_coords.withColumns(
        {"zone": grid_cell(ZONE_SIZE), "strip_area": strip_area}
    ).drop("x", "y")


def _sum_cost_and_area(sections: DataFrame, prefix: str, *keys: str) -> DataFrame:
    """Sum cost and area by `keys`, using decimals so that subtracting a route's contribution is exact."""
    return sections.groupBy(*keys).agg(
        expr(f"sum(cast(land_cost AS decimal(28, 2))) AS {prefix}_cost"),
        expr(f"sum(cast(strip_area AS decimal(28, 2))) AS {prefix}_area"),
    )


def _global_totals(model: DataFrame) -> tuple[Column, Column]:
    return (
        model.select(F.sum("zone_cost")).scalar(),
        model.select(F.sum("zone_area")).scalar(),
    )


def _predicted_cost(
    zone_cost: Column, zone_area: Column, total_cost: Column, total_area: Column
) -> Column:
    zone_cost, zone_area, total_cost, total_area = (
        coalesce(amount.cast("double"), lit(0.0))
        for amount in (zone_cost, zone_area, total_cost, total_area)
    )
    smoothed_rate = (
        zone_cost + _ZONE_PRIOR_WEIGHT * try_divide(total_cost, total_area)
    ) / (zone_area + _ZONE_PRIOR_WEIGHT)
    return greatest(smoothed_rate * col("strip_area"), lit(0.0))
