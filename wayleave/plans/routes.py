"""Route planning: costs, cost allocation, and width and alignment scenarios.

Scenarios are encoded as a column on the roads, so all are evaluated in a single pass over the map layers.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    expr,
    first,
    flatten,
    floor,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from wayleave.functions.geometry import point_segment_distance, whole_area
from wayleave.functions.money import sum_or_zero
from wayleave.operators.cover import Cover, build_cover
from wayleave.operators.frames import skew_join, union_by_name
from wayleave.operators.paths import find_least_cost_paths
from wayleave.plans.corridor import build_corridor, road_edges, find_shape_hits
from wayleave.plans.layers import (
    PARCEL_KEY,
    current_shapes,
    drop_superseded,
    get_valid_outlines,
    shape,
    usable_roads,
    with_outlines,
)
from wayleave.plans.parcels import VALUE_CELL_SIZE, land_value_grid
from wayleave.plans.registers import (
    is_house,
    taking_group_key,
    record_prices,
    build_registers,
)
from wayleave.session import materialize, checkpoint_dataframe
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import KINDS

EXTRA_WIDTHS = (0, 2, 5, 10, 20)
# Name and direction of each route variant, in tie-breaking order.
SHIFTS = (
    ("planned", 0, 0),
    ("east", 1, 0),
    ("west", -1, 0),
    ("north", 0, 1),
    ("south", 0, -1),
)
UNMAPPED_CELL_COST = 1_000_000.0
_GUESSING_PASSES, _LATER_PROBES = 3, 5


def route_costs(registry: Registry) -> DataFrame:
    """Return the takings and cost of each route if built in isolation."""
    roads = _routed_roads(registry)
    kind_counts = (
        count_if(col("kind") == kind).alias(f"{kind}_count") for kind in KINDS
    )
    costs = (
        _registers_by_scenario(registry, roads, ["route"])
        .groupBy("route")
        .agg(
            *kind_counts,
            count_distinct("owner_id").alias("owners"),
            *_cost_aggregates(),
        )
    )
    return (
        roads.groupBy("route")
        .agg(F.count("*").alias("sections"))
        .join(costs, "route", "left")
        .fillna(0)
    )


def route_cost_shares(registry: Registry) -> DataFrame:
    """Allocate the total cost across routes: land pro rata by area taken, houses in equal shares."""
    roads = usable_roads(registry.road)
    scenario_roads = roads.withColumn("alone", explode(lit([True, False])))
    scenario_roads = scenario_roads.withColumn(
        "route", when(col("alone"), col("route"))
    )
    hits = find_shape_hits(registry, build_corridor(scenario_roads, ["alone", "route"]))

    lot_costs = (
        build_registers(registry, hits.where("NOT alone"))
        .groupBy("kind", "lot")
        .agg(F.sum("sum_money").alias("bill"))
    )
    weight = F.max(when(is_house(), 1.0).otherwise(col("area"))).alias("weight")
    route_weights = (
        hits.where("alone").groupBy("route", "kind", taking_group_key()).agg(weight)
    )
    total_weights = route_weights.groupBy("kind", "lot").agg(
        F.sum("weight").alias("all_weight")
    )
    shares = skew_join(
        route_weights, total_weights.join(lot_costs, ["kind", "lot"]), ["kind", "lot"]
    ).selectExpr("route", "kind", "bill * try_divide(weight, all_weight) AS share")
    kind_totals = (
        sum_or_zero(when(col("kind") == kind, col("share"))).alias(f"{kind}_money")
        for kind in KINDS
    )
    return (
        union_by_name([shares, roads.select("route")])
        .groupBy("route")
        .agg(*kind_totals)
    )


def widening_scenarios(
    registry: Registry, extra_widths: Sequence[int] = EXTRA_WIDTHS
) -> DataFrame:
    """Aggregate takings, owners, area and cost by kind, widening all usable roads by each of `extra_widths` (metres)."""
    extra_width = explode(lit(list(extra_widths))).alias("extra_width")
    roads = usable_roads(registry.road).select("geom", "width", extra_width)
    roads = roads.withColumn("width", col("width") + col("extra_width").cast("long"))
    scenario_totals = (
        _registers_by_scenario(registry, roads, ["extra_width"])
        .groupBy("extra_width", "kind")
        .agg(
            F.count("*").alias("takings"),
            count_distinct("owner_id").alias("owners"),
            sum_or_zero("area").alias("area"),
            sum_or_zero("sum_money").alias("sum_money"),
        )
    )
    scenarios = (
        registry.spark.range(1)
        .select(extra_width)
        .withColumn("kind", explode(lit(list(registry.kinds))))
    )
    return scenarios.join(scenario_totals, ["extra_width", "kind"], "left").fillna(0)


def route_shift_options(registry: Registry, distance: float = 25.0) -> DataFrame:
    """Rank each route's planned alignment and four variants shifted by `distance`, in ascending order of cost."""
    variant_literals = (
        f"('{name}', {rank}, {x * distance}D, {y * distance}D)"
        for rank, (name, x, y) in enumerate(SHIFTS)
    )
    variants = expr(f"inline(array({', '.join(variant_literals)}))").alias(
        "variant", "rank", "dx", "dy"
    )
    shifted_patch = col("patch")
    for coord in ("ax", "ay", "bx", "by"):
        shifted_patch = shifted_patch.withField(
            coord, col(f"patch.{coord}") + col(f"d{coord[1]}")
        )

    roads = _routed_roads(registry)
    scenario_key = ["route", "variant"]
    corridors = build_cover(
        road_edges(roads, "route")
        .select("*", variants)
        .withColumn("patch", shifted_patch),
        scenario_key,
    )
    land_area = sum_or_zero(when(~is_house(), col("area")))
    scenario_totals = (
        build_registers(registry, find_shape_hits(registry, corridors), scenario_key)
        .groupBy(*scenario_key)
        .agg(
            land_area.alias("land_area"),
            count_if(is_house()).alias("house_count"),
            *_cost_aggregates(),
        )
    )
    cost_window = Window.partitionBy("route").orderBy(F.round("sum_money", 2), "rank")
    return (
        roads.select("route")
        .distinct()
        .select("route", variants)
        .join(scenario_totals, scenario_key, "left")
        .fillna(0)
        .withColumn("place", row_number().over(cost_window))
        .drop("rank", "dx", "dy")
    )


def affordable_widening(
    registry: Registry, max_cost_ratio: float = 1.35, max_widening: int = 32
) -> DataFrame:
    """Find each route's largest half-width increase, in whole metres, within `max_cost_ratio` times its base cost.

    Cost is non-decreasing in width, so each iteration evaluates a few widths per route and narrows the
    interval between the widest affordable and narrowest unaffordable width. Early iterations probe around
    an estimate, which is enough for most routes to converge; the result never depends on the estimate.
    """
    roads = _routed_roads(registry)
    max_corridor = build_corridor(
        roads.withColumn("width", expr(f"width + 2L * {max_widening}")), ["route"]
    )
    shape_costs = checkpoint_dataframe(
        _shape_costs_within_reach(registry, max_corridor)
    )
    costs = _widened_costs(
        shape_costs, roads, roads.select("route").distinct().withColumn("extra", lit(0))
    )
    cost_growth = checkpoint_dataframe(
        _estimate_cost_growth(shape_costs, roads, max_corridor, max_widening)
    )
    within_budget = col("cost") <= max_cost_ratio * col("base_cost")
    for iteration in count():
        bounds = materialize(
            costs.withColumn(
                "base_cost",
                first("cost").over(Window.partitionBy("route").orderBy("extra")),
            )
            .groupBy("route", "base_cost")
            .agg(
                F.max(when(within_budget, col("extra"))).alias("low"),
                F.max(when(within_budget, col("cost"))).alias("widened_cost"),
                F.min(
                    when(within_budget, max_widening + 1).otherwise(col("extra"))
                ).alias("high"),
                F.min("land_cost").alias("land_cost"),
                expr(
                    "try_divide(max(land_cost) - min(land_cost), max(extra)) AS land_per_metre"
                ),
            )
        )
        unconverged = bounds.where("high - low > 1")
        if unconverged.isEmpty():
            return bounds.selectExpr(
                "route", "base_cost", "low AS extra_half_width", "widened_cost"
            )
        if iteration < _GUESSING_PASSES:
            probes = _estimate_probe_widths(unconverged, cost_growth, max_cost_ratio)
        else:
            stride = f"int(ceil((high - low) / {_LATER_PROBES + 1}))"
            probes = unconverged.selectExpr(
                "route",
                f"explode(sequence(low + {stride}, high - 1, {stride})) AS extra",
            )
        costs = costs.union(_widened_costs(shape_costs, roads, probes))


def least_cost_alignment(registry: Registry, margin: int = 10) -> DataFrame:
    """Find the least-cost path through the land value grid between each route's endpoints."""
    endpoints = {
        "start": expr("min_by(geom.lines[0][0], gid)"),
        "end": expr("max_by(element_at(element_at(geom.lines, -1), -1), gid)"),
    }
    cell_coords = (
        floor(endpoints[name][axis] / VALUE_CELL_SIZE).alias(f"{name}_{axis}")
        for name in endpoints
        for axis in "xy"
    )
    route_endpoints = (
        _routed_roads(registry).groupBy(col("route").alias("id")).agg(*cell_coords)
    )
    costs = land_value_grid(registry).selectExpr(
        "cell_x AS x", "cell_y AS y", "land_value AS cost"
    )
    return find_least_cost_paths(
        route_endpoints, costs, margin, UNMAPPED_CELL_COST
    ).withColumnRenamed("id", "route")


def _routed_roads(registry: Registry) -> DataFrame:
    return usable_roads(registry.road).where("route IS NOT NULL")


def _registers_by_scenario(
    registry: Registry, roads: DataFrame, scenario_key: list[str]
) -> DataFrame:
    return build_registers(
        registry,
        find_shape_hits(registry, build_corridor(roads, scenario_key)),
        scenario_key,
    )


def _cost_aggregates() -> list[Column]:
    return [
        count_if(isnull("sum_money")).alias("unpriced"),
        sum_or_zero("sum_money").alias("sum_money"),
    ]


def _shape_costs_within_reach(registry: Registry, max_corridor: Cover) -> DataFrame:
    """Return shapes near `max_corridor` with a positive `stake`: price per m² for land, total building cost for houses."""
    houses = registry.only("house")
    building_costs = (
        record_prices(houses)
        .join(current_shapes(houses, whole_area().alias("area")), PARCEL_KEY)
        .groupBy("kind", taking_group_key())
        .agg(expr("sum(greatest(area * floors * price, 0D)) AS stake"))
    )
    land_prices = (
        record_prices(registry)
        .where(~is_house())
        .select("kind", taking_group_key(), col("price").alias("stake"))
    )
    nearby_keys = (
        max_corridor.around(
            get_valid_outlines(registry).select(*PARCEL_KEY, "gid", shape())
        )
        .select(*PARCEL_KEY, "gid")
        .distinct()
    )
    shapes = with_outlines(
        drop_superseded(nearby_keys, registry), registry, taking_group_key(), shape()
    ).drop("num")
    return skew_join(
        shapes, building_costs.union(land_prices).where("stake > 0"), ["kind", "lot"]
    )


def _estimate_cost_growth(
    stakes: DataFrame, roads: DataFrame, max_corridor: Cover, max_widening: int
) -> DataFrame:
    """Estimate each route's relative strip growth per metre (`share`) and building cost added at each metre (`buildings`).

    No overlay is needed: a building's full cost is assigned to the first extra metre that reaches its nearest vertex.
    """
    vertices = max_corridor.pairs(stakes.where(is_house())).select(
        "*", inline(flatten("shape.rings"))
    )
    clearance = (
        point_segment_distance("patch", "x", "y") - col("patch.r") + max_widening
    )
    building_costs = (
        vertices.groupBy("route", "lot", "stake")
        .agg(ceil(F.min(clearance)).alias("extra"))
        .where(col("extra").between(1, max_widening))
        .groupBy("route", "extra")
        .agg(F.sum("stake").alias("stake"))
        .groupBy("route")
        .agg(collect_list(struct("extra", "stake")).alias("buildings"))
    )
    length_sql = "hypot(patch.bx - patch.ax, patch.by - patch.ay)"
    growth_rate = expr(
        f"try_divide(sum({length_sql}), sum({length_sql} * patch.r)) AS share"
    )
    return (
        road_edges(roads, "route")
        .groupBy("route")
        .agg(growth_rate)
        .join(building_costs, "route", "left")
    )


def _estimate_probe_widths(
    bounds: DataFrame, cost_growth: DataFrame, max_cost_ratio: float
) -> DataFrame:
    """Return each route's estimated maximum affordable width and the next one up, if strictly within its search bounds."""
    land_cost_sql = "(e - low) * coalesce(land_per_metre, land_cost * share, 0D)"
    building_cost_sql = "nvl(aggregate(buildings, 0D, (due, b) -> due + if(b.extra > low AND b.extra <= e, b.stake, 0D)), 0D)"
    estimate_sql = f"low + size(filter(sequence(low + 1, high - 1), e -> {land_cost_sql} + {building_cost_sql} <= reserve))"
    return (
        bounds.join(cost_growth, "route", "left")
        .withColumn("reserve", max_cost_ratio * col("base_cost") - col("widened_cost"))
        .withColumn("guess", expr(estimate_sql))
        .selectExpr(
            "route",
            "explode(sequence(greatest(guess, low + 1), least(guess + 1, high - 1))) AS extra",
        )
    )


def _widened_costs(stakes: DataFrame, roads: DataFrame, probes: DataFrame) -> DataFrame:
    """Sum positive `area_money` for each probed route and `extra` half width, in total and for land only."""
    probe_key = ["route", "extra"]
    probes = materialize(probes)
    widened_roads = checkpoint_dataframe(
        skew_join(roads, probes, ["route"]).selectExpr(
            *probe_key, "width + 2L * extra AS width", "geom"
        )
    )
    amount = col("stake") * when(is_house(), 1.0).otherwise(col("area"))
    lot_costs = (
        build_corridor(widened_roads, probe_key)
        .intersect(stakes)
        .groupBy(*probe_key, "kind", "lot")
        .agg(F.max(amount).alias("paid"))
    )
    land_cost = sum_or_zero(when(~is_house(), col("paid"))).alias("land_cost")
    return checkpoint_dataframe(
        union_by_name([lot_costs, probes])
        .groupBy(*probe_key)
        .agg(sum_or_zero("paid").alias("cost"), land_cost)
    )
