"""2D k-means where k grows with the data, so the centroids are stored in a DataFrame too.

Clusters are initialised from consecutive points along a Z-order curve and refined block by block within
tasks. Global Lloyd iterations, using an exact nearest-centroid join, then correct the block boundaries.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sequence,
)

from wayleave.kernels.means import refine_clusters
from wayleave.operators.frames import skew_join
from wayleave.operators.ordering import SlicedWindow, row_number, top_n_per_group
from wayleave.session import materialize

SITES_PER_BLOCK = 64
_Z_ORDER_BITS = 24
_POINT_COLUMNS = ["x", "y", "weight"]
_SQUARED_DISTANCE_SQL = "pow(x - site_x, 2) + pow(y - site_y, 2)"


def cluster_points(
    points: DataFrame, per_site: int, tolerance: float = 0.005
) -> DataFrame:
    """Return each distinct `x`, `y` with its nearest centroid: `site` (numbered from 1), `site_x` and `site_y`.

    There is one site per `per_site` rows, rounded up and capped at the number of distinct positions.
    At convergence, recentring every site would reduce the squared error by at most the fraction `tolerance`.
    """
    positions = materialize(points.groupBy("x", "y").agg(count("*").alias("weight")))
    num_rows, num_positions, x0, y0, extent = positions.selectExpr(
        "sum(weight)",
        "count(*)",
        "min(x)",
        "min(y)",
        "greatest(max(x) - min(x), max(y) - min(y), 1D)",
    ).first()
    if not num_positions:
        return positions.selectExpr("x", "y", "1 AS site", "x AS site_x", "y AS site_y")
    num_sites = min(math.ceil(num_rows / per_site), num_positions)

    z_order_window = SlicedWindow([], ["curve", "x", "y"])
    ranked = z_order_window.slice(
        positions.withColumn("curve", _z_order(x0, y0, extent))
    )
    ranked = z_order_window.apply(ranked, rank=row_number())
    assigned = _refine_clusters(
        ranked.selectExpr(
            *_POINT_COLUMNS,
            f"(cast(rank - 1 AS decimal(19)) * {num_sites}) div {num_positions} + 1 AS site",
        )
    )
    while True:
        assigned = materialize(
            _assign_nearest_site(materialize(_update_centroids(assigned)), extent)
        )
        new_seeds = _reseed_empty_clusters(assigned)
        if not new_seeds.isEmpty():
            assigned = assigned.join(new_seeds, ["x", "y"], "left").withColumn(
                "site", coalesce("refill", "site")
            )
            continue
        num_used_sites, num_reassigned, error_reduction, squared_error = (
            _compute_convergence_stats(assigned)
        )
        if not num_reassigned or error_reduction <= tolerance * squared_error:
            break
    if num_used_sites < num_sites:
        site_window = SlicedWindow([], ["site"])
        site_numbers = site_window.apply(
            site_window.slice(assigned.select("site").distinct()), number=row_number()
        )
        assigned = assigned.join(site_numbers, "site").withColumn("site", col("number"))
    return assigned.selectExpr("x", "y", "int(site) AS site", "site_x", "site_y")


def _z_order(x0: float, y0: float, extent: float) -> Column:
    grid_x, grid_y = (
        f"floor(({v} - ({v0}D)) / {extent}D * {2**_Z_ORDER_BITS - 1})"
        for v, v0 in (("x", x0), ("y", y0))
    )
    digit = f"bigint(getbit({grid_x}, bit) + 2 * getbit({grid_y}, bit))"
    return expr(
        f"aggregate(sequence({_Z_ORDER_BITS - 1}, 0), 0L, (code, bit) -> 4 * code + {digit})"
    )


def _refine_clusters(assigned: DataFrame) -> DataFrame:
    def refine_block(block: pa.Table) -> pa.Table:
        block = block.select([*_POINT_COLUMNS, "site"]).sort_by(
            [("x", "ascending"), ("y", "ascending")]
        )
        refined = refine_clusters(*(column.to_numpy() for column in block.columns))
        return block.select(_POINT_COLUMNS).append_column("site", pa.array(refined))

    blocks = assigned.withColumn(
        "block", expr(f"(site - 1) div {SITES_PER_BLOCK}")
    ).groupBy("block")
    return materialize(
        blocks.applyInArrow(
            refine_block, "x double, y double, weight bigint, site bigint"
        )
    )


def _update_centroids(assigned: DataFrame) -> DataFrame:
    """Move each site to the weighted mean of its points, rounded to a micrometre so summation order has no effect."""

    def weighted_mean(axis: str) -> Column:
        rounded = f"round(sum({axis} * weight) / sum(weight), 6)"
        return expr(
            f"least(greatest({rounded}, min({axis})), max({axis})) AS site_{axis}"
        )

    return skew_join(
        assigned.select(*_POINT_COLUMNS, "site"),
        assigned.groupBy("site").agg(weighted_mean("x"), weighted_mean("y")),
        ["site"],
    )


def _assign_nearest_site(assigned: DataFrame, extent: float) -> DataFrame:
    """Assign each point to its nearest site, keeping the previous site as `former`.

    The distance to a point's current site bounds its search radius, so it searches the grid level
    whose cells are about that wide. Sites are indexed at every level.
    """
    levels = explode(sequence(lit(1), lit(math.ceil(math.log2(extent)) + 3)))
    sites = (
        assigned.select("site", "site_x", "site_y")
        .distinct()
        .withColumn("level", levels)
    )
    query_points = assigned.selectExpr(
        *_POINT_COLUMNS, "site AS former", f"sqrt({_SQUARED_DISTANCE_SQL}) + 1 AS reach"
    )
    query_points = query_points.withColumn("level", expr("int(ceil(log2(2 * reach)))"))
    for axis in "xy":
        first_cell, last_cell = (
            f"floor(({axis} {sign} reach) / pow(2, level))" for sign in "-+"
        )
        query_points = query_points.withColumn(
            f"cell_{axis}", expr(f"explode(sequence({first_cell}, {last_cell}))")
        )
        sites = sites.withColumn(
            f"cell_{axis}", expr(f"floor(site_{axis} / pow(2, level))")
        )
    nearest = expr(
        f"min(struct({_SQUARED_DISTANCE_SQL} AS squared, site != former AS moved, site, site_x, site_y)) AS best"
    )
    candidates = query_points.join(sites.hint("merge"), ["level", "cell_x", "cell_y"])
    return (
        candidates.groupBy(*_POINT_COLUMNS, "former")
        .agg(nearest)
        .select(*_POINT_COLUMNS, "former", "best.*")
    )


def _reseed_empty_clusters(assigned: DataFrame) -> DataFrame:
    """Pick a new seed for each empty cluster: its former point with the largest squared error."""
    orphaned_points = assigned.join(
        assigned.selectExpr("site AS former").distinct(), "former", "left_anti"
    )
    farthest = top_n_per_group(
        orphaned_points.where("squared > 0"),
        ["former"],
        [desc("squared"), asc("x"), asc("y")],
        1,
        "place",
    )
    return farthest.selectExpr("x", "y", "former AS refill")


def _compute_convergence_stats(assigned: DataFrame) -> tuple[int, int, float, float]:
    """Return (sites in use, points reassigned, error reduction from recentring, total squared error)."""
    site_stats = assigned.groupBy("site").agg(
        count_if("moved").alias("moved"),
        expr(
            "(pow(sum(weight * (x - site_x)), 2) + pow(sum(weight * (y - site_y)), 2)) / sum(weight) AS gain"
        ),
        expr("sum(weight * squared) AS squared"),
    )
    return site_stats.selectExpr(
        "count(*)", "sum(moved)", "sum(gain)", "sum(squared)"
    ).first()
