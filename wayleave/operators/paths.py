"""Least-cost paths over a cost grid, each restricted to its own bounding box.

Each box is split into blocks small enough for one task. Blocks exchange the best known costs to
their boundary nodes (`gates`) until convergence. Each boundary node stores its predecessor, so a
path's boundary nodes are recovered by pointer doubling, and the legs between them are traced in
parallel. A box that fits in one block has only a final leg and is searched once.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayleave.kernels.graphs import BlockSearch
from wayleave.operators.frames import skew_join, spread, union_by_name
from wayleave.operators.ordering import top_n_per_group
from wayleave.session import materialize

BLOCK_SIDE = 512
_CHUNK_SIDE = 16
_BLOCK_KEY = ["trip", "block"]
_COST_COLUMNS = ("cost_x", "cost_y", "cost")
_TRIP_CELL_KEY = ["trip", "x", "y"]
_PATH_STATE_COLUMNS = [
    "x",
    "y",
    "spent",
    "steps",
    "from_x",
    "from_y",
    "entry_x",
    "entry_y",
]
_BOUNDARY_NODE_SCHEMA = ", ".join(
    f"{name} {'double' if name == 'spent' else 'bigint'}"
    for name in _PATH_STATE_COLUMNS
)
_LEG_SCHEMA = "depth bigint, spent double, steps bigint, cells array<struct<cell_x:bigint,cell_y:bigint>>"


def find_least_cost_paths(
    trips: DataFrame, costs: DataFrame, margin: int, default_cost: float
) -> DataFrame:
    """Return the minimum total `path_cost` and the `cells` of one optimal path per trip `id`, including endpoints.

    `trips` has `id`, `start_x`, `start_y`, `end_x` and `end_y`; `costs` has `x`, `y` and a
    non-negative `cost`. Paths move between cells that share an edge and stay within the bounding
    box of their endpoints, padded by `margin` cells.
    """
    trips = materialize(_with_search_bounds(trips, margin))
    blocks = materialize(_blocks(trips, costs)).withColumn(
        "default_cost", lit(default_cost)
    )
    start_exprs = (
        f"start_{axis} AS {prefix}{axis}"
        for prefix in ("", "from_", "entry_")
        for axis in "xy"
    )
    start_nodes = trips.selectExpr("trip", *start_exprs, "0D AS spent", "0L AS steps")
    gates = _relax_boundary_nodes(
        blocks, start_nodes.withColumn("block", _block_bounds("x", "y"))
    )

    targets = trips.selectExpr(
        "trip", "end_x AS target_x", "end_y AS target_y", "0L AS depth"
    )
    targets = targets.withColumn("block", _block_bounds("target_x", "target_y"))
    legs = materialize(
        _search(blocks, gates.join(targets, _BLOCK_KEY), BlockSearch.leg, _LEG_SCHEMA)
    )
    last_boundary_nodes = legs.where("steps > 0").selectExpr(
        "trip", "cells[0].cell_x AS x", "cells[0].cell_y AS y", "depth"
    )
    if not last_boundary_nodes.isEmpty():
        legs = legs.union(
            _search(
                blocks,
                _backtrack_legs(gates, last_boundary_nodes),
                BlockSearch.leg,
                _LEG_SCHEMA,
            )
        )
    sorted_legs = sort_array(collect_list(struct("depth", "cells")), asc=False)
    return legs.groupBy(col("trip.id").alias("id")).agg(
        min_by("spent", "depth").alias("path_cost"),
        flatten(sorted_legs["cells"]).alias("cells"),
    )


def _with_search_bounds(trips: DataFrame, margin: int) -> DataFrame:
    """Add each trip's bounding box and block size. Narrow boxes use elongated blocks to reduce the block count."""
    max_block_cells = BLOCK_SIDE**2
    bounds = {
        f"{axis}0": least(f"start_{axis}", f"end_{axis}") - margin for axis in "xy"
    }
    bounds |= {
        f"{axis}1": greatest(f"start_{axis}", f"end_{axis}") + margin for axis in "xy"
    }
    width = expr(
        f"least(x1 - x0 + 1, greatest({BLOCK_SIDE}, {max_block_cells} div (y1 - y0 + 1)))"
    )
    bounded_trips = (
        trips.withColumns(bounds)
        .withColumn("width", width)
        .withColumn("height", expr(f"{max_block_cells} div width"))
    )
    return bounded_trips.select(
        struct("id", *bounds, "width", "height").alias("trip"),
        "start_x",
        "start_y",
        "end_x",
        "end_y",
    )


def _block_bounds(x: str, y: str) -> Column:
    x0 = f"{x} - ({x} - trip.x0) % trip.width"
    y0 = f"{y} - ({y} - trip.y0) % trip.height"
    return expr(
        f"""named_struct('x0', {x0}, 'x1', least({x0} + trip.width - 1, trip.x1),
                                   'y0', {y0}, 'y1', least({y0} + trip.height - 1, trip.y1))"""
    )


def _blocks(trips: DataFrame, costs: DataFrame) -> DataFrame:
    """Return one row per trip and block, with the known cell costs from every chunk that the block overlaps."""
    blocks = (
        trips.selectExpr(
            "trip", "explode(sequence(trip.x0, trip.x1, trip.width)) AS corner_x"
        )
        .withColumn(
            "corner_y", expr("explode(sequence(trip.y0, trip.y1, trip.height))")
        )
        .select("trip", _block_bounds("corner_x", "corner_y").alias("block"))
    )
    for axis in "xy":
        chunk_range = sequence(
            *(floor(col(f"block.{axis}{suffix}") / _CHUNK_SIDE) for suffix in "01")
        )
        blocks = blocks.withColumn(f"chunk_{axis}", explode(chunk_range))
        costs = costs.withColumn(f"chunk_{axis}", floor(col(axis) / _CHUNK_SIDE))
    chunk_key = ["chunk_x", "chunk_y"]
    chunks = costs.groupBy(*chunk_key).agg(
        collect_list(struct("x", "y", "cost")).alias("costs")
    )
    return (
        skew_join(blocks, chunks.hint("merge"), chunk_key, "left")
        .groupBy(*_BLOCK_KEY)
        .agg(flatten(collect_list("costs")).alias("costs"))
        .selectExpr(
            *_BLOCK_KEY, "costs.x AS cost_x", "costs.y AS cost_y", "costs.cost AS cost"
        )
    )


def _relax_boundary_nodes(blocks: DataFrame, gates: DataFrame) -> DataFrame:
    """Propagate candidate costs between each trip's blocks until every boundary node has its minimum cost."""
    active_blocks = gates.where(
        "trip.x1 - trip.x0 >= trip.width OR trip.y1 - trip.y0 >= trip.height"
    ).select(*_BLOCK_KEY)
    while not active_blocks.isEmpty():
        updates = (
            _search(
                blocks,
                gates.join(active_blocks, _BLOCK_KEY),
                BlockSearch.offers,
                _BOUNDARY_NODE_SCHEMA,
            )
            .where("x BETWEEN trip.x0 AND trip.x1 AND y BETWEEN trip.y0 AND trip.y1")
            .withColumns({"block": _block_bounds("x", "y"), "is_news": lit(True)})
        )
        candidates = gates.withColumn("is_news", lit(False)).unionByName(updates)
        cost_order = [
            asc(name) for name in ("spent", "steps", "is_news", "from_x", "from_y")
        ]
        best_candidates = materialize(
            top_n_per_group(candidates, _TRIP_CELL_KEY, cost_order, 1, "place").drop(
                "place"
            )
        )
        gates = best_candidates.drop("is_news")
        active_blocks = best_candidates.where("is_news").select(*_BLOCK_KEY).distinct()
    return gates


def _backtrack_legs(gates: DataFrame, path_nodes: DataFrame) -> DataFrame:
    """Return the entry node, target and `depth` (counted from the path's end) of every leg before `path_nodes`.

    Uses pointer doubling: each iteration doubles both the number of known path nodes and the jump distance.
    """
    non_start_nodes = gates.where("steps > 0")
    jumps = non_start_nodes.selectExpr(
        *_TRIP_CELL_KEY, "entry_x AS to_x", "entry_y AS to_y"
    )
    stride = 1
    while True:
        ancestors = path_nodes.join(jumps, _TRIP_CELL_KEY).selectExpr(
            "trip", "to_x AS x", "to_y AS y", f"depth + {stride} AS depth"
        )
        ancestors = materialize(ancestors)
        if ancestors.isEmpty():
            break
        path_nodes = path_nodes.union(ancestors)
        stride = 2 * stride
        first_hops = jumps.selectExpr(
            "trip", "x AS own_x", "y AS own_y", "to_x AS x", "to_y AS y"
        )
        jumps = materialize(
            first_hops.join(jumps, _TRIP_CELL_KEY).selectExpr(
                "trip", "own_x AS x", "own_y AS y", "to_x", "to_y"
            )
        )
    endpoint_exprs = (
        "entry_x AS x",
        "entry_y AS y",
        "from_x AS target_x",
        "from_y AS target_y",
    )
    return (
        path_nodes.join(non_start_nodes, _TRIP_CELL_KEY)
        .selectExpr("trip", *endpoint_exprs, "depth + 1 AS depth")
        .join(gates, _TRIP_CELL_KEY)
    )


def _search(
    blocks: DataFrame,
    gates: DataFrame,
    answer: Callable[[BlockSearch], list[dict]],
    columns: str,
) -> DataFrame:
    """Search blocks from the given boundary nodes and return the rows produced by `answer`, tagged with their trip.

    Extra columns in `gates` act as grouping keys that distinguish multiple searches of the same block.
    """
    grouped_nodes = gates.groupBy(*gates.drop(*_PATH_STATE_COLUMNS).columns).agg(
        collect_list(struct(*_PATH_STATE_COLUMNS)).alias("gates")
    )
    search_inputs = spread(
        blocks.join(grouped_nodes.hint("merge"), _BLOCK_KEY), *_BLOCK_KEY
    ).select("*", "block.*")
    schema = StructType.fromDDL(f"trip {dict(blocks.dtypes)['trip']}, {columns}")
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches):
        for batch in batches:
            for row in batch.to_struct_array():
                block = {
                    name: value.as_py()
                    for name, value in row.items()
                    if name not in _COST_COLUMNS
                }
                results = answer(
                    BlockSearch(
                        block, *(row[name].values.to_numpy() for name in _COST_COLUMNS)
                    )
                )
                yield pa.RecordBatch.from_pylist(
                    [{"trip": block["trip"], **result} for result in results],
                    arrow_schema,
                )

    return search_inputs.mapInArrow(search_partition, schema)
