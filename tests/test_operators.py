"""Test the distributed operators with lowered thresholds so small inputs exercise the large-scale code paths."""

import math
import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, flatten, lit, size

from tests.brute import geometry as g
from tests.brute.answers import min_path_cost
from tests.brute.world import group_by, sum_non_null
from tests.compare import assert_same_rows, collect_tuples
from tests.patches import PATCH_SCHEMA, capsule_patch, to_convex_polygons, region_patch
from tests.village import box, ring
from wayleave.operators import (
    clustering,
    components,
    cover,
    distances,
    grid,
    ordering,
    paths,
)
from wayleave.operators.overlay import Area, at_most, overlay
from wayleave.operators.seams import find_connected_regions


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles still run as multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_long_patches_explode_only_to_nearby_cells(spark):
    patches = [
        capsule_patch((0, 0), (50_000, -49_000), 9),
        region_patch(ring((0, 0), (40, 0), (50_000, 51_000))),
    ]
    cells_df = grid.explode_to_cells(
        spark.createDataFrame(enumerate(patches), f"id int, patch {PATCH_SCHEMA}"),
        "patch",
    )
    for index, rows in group_by(
        collect_tuples(cells_df.drop("patch")), lambda row: row[0]
    ).items():
        cells, polygons = {row[1:] for row in rows}, to_convex_polygons(
            [patches[index]]
        )
        candidate_cells = g.covering_cells(
            g.bounding_box([point for polygon in polygons for point in polygon]),
            grid.CELL_SIZE,
        )
        intersecting_cells = {
            cell
            for cell, corners in candidate_cells
            if g.intersect_parts([corners], polygons)
        }
        assert intersecting_cells <= cells
        assert len(rows) == len(cells) < 1.3 * len(intersecting_cells)


def test_large_shape_keeps_only_nearby_vertices_per_cell(spark):
    def make_wavy_ring(radius, num_points):
        angles = (2 * math.pi * i / num_points for i in range(num_points))
        return ring(
            *(
                (r * math.cos(a), r * math.sin(a))
                for a in angles
                for r in [radius + 150 * math.sin(9 * a)]
            )
        )

    region = g.Region(
        [[make_wavy_ring(1500, 3000), make_wavy_ring(600, 1000), box(990, 0, 1010, 20)]]
    )
    cells_df = grid.explode_to_cells(
        spark.createDataFrame(
            [(region_patch(*region.rings),)], f"shape {PATCH_SCHEMA}"
        ),
        "shape",
    )
    areas_df = overlay(
        cells_df.withColumn("points", size(flatten("shape.rings"))),
        grid.cell_box(),
        a=Area("shape"),
    )
    area, max_points = areas_df.agg(F.sum("a"), F.max("points")).first()
    assert area == pytest.approx(region.whole_area, abs=1e-4)
    assert max_points < 200


def test_dense_cell_is_dissolved_in_batches_without_losing_area(
    spark, monkeypatch, draw
):
    monkeypatch.setattr(cover, "PATCHES_PER_CELL", 5)
    monkeypatch.setattr(cover, "BROADCAST_BYTES", 0)
    ramps = [
        capsule_patch(
            *((draw.uniform(200, 300), draw.uniform(20, 90)) for _ in "ab"), 2
        )
        for _ in range(25)
    ]
    ramps.append(capsule_patch((200, 5), (300, 5), 5))
    plots = {
        "across": box(230, 0, 280, 60),
        "touching": box(210, -9, 220, 0),
        "apart": box(210, -9, 220, -1),
    }
    rows = [(route, ramp) for route in (None, "A") for ramp in ramps + ramps[:1] * 60]
    corridor = cover.build_cover(
        spark.createDataFrame(rows, f"route string, patch {PATCH_SCHEMA}"), ["route"]
    )
    shapes_df = spark.createDataFrame(
        [(n, region_patch(path)) for n, path in plots.items()],
        f"num string, shape {PATCH_SCHEMA}",
    )

    area = g.area(g.Region([[plots["across"]]]).inside(to_convex_polygons(ramps)))
    expected = [
        (route, *hit)
        for route in (None, "A")
        for hit in (("across", area), ("touching", 0.0))
    ]
    assert_same_rows(collect_tuples(corridor.intersect(shapes_df)), expected, 2)
    assert corridor.cells("patches").agg(F.max(size("patches"))).first()[0] <= 5


def test_dense_cell_split_into_blocks_yields_each_pair_once(spark, monkeypatch, draw):
    monkeypatch.setattr(grid, "ROWS_PER_BLOCK", 10)
    boxes = [
        (x, y, x + 20, y + 20)
        for x, y in ((draw.uniform(0, 200), draw.uniform(0, 200)) for _ in range(70))
    ]
    schema = "cell_x long, cell_y long, id int, box struct<x0:double,y0:double,x1:double,y1:double>"
    pairs_df = grid.find_overlapping_boxes(
        spark.createDataFrame([(0, 0, *row) for row in enumerate(boxes)], schema)
    )
    expected = [
        (i, j)
        for i, j in combinations(range(70), 2)
        if g.boxes_intersect(boxes[i], boxes[j], margin=0)
    ]
    assert_same_rows(collect_tuples(pairs_df.select("id_a", "id_b")), expected, 2)


def test_regions_connect_along_edges_but_not_at_corners(spark):
    plots = [
        box(-300, 10, 900, 20),
        box(890, 20, 900, 500),
        box(900, 500, 910, 510),
        box(240, 240, 250, 250),
    ]
    plots.append(box(250, 250, 255, 255))
    patches_df = spark.createDataFrame(
        [(1, region_patch(plot)) for plot in plots], f"owner int, patch {PATCH_SCHEMA}"
    )
    areas = [
        area
        for _, area in collect_tuples(
            find_connected_regions(cover.build_cover(patches_df, ["owner"]))
        )
    ]
    assert sorted(areas) == [25.0, 100.0, 100.0, 16_800.0]


def test_sliced_window_matches_unsliced_window(spark, many_partitions, draw):
    rows = [
        (draw.choice([None, None, None, "a", "b"]), i, draw.choice([None, i]))
        for i in range(300)
    ]
    window = ordering.SlicedWindow(["key"], ["i"])
    value = col("value")
    sliced_df = window.slice(
        spark.createDataFrame(rows, "key string, i int, value int")
    )
    functions = {
        "position": ordering.row_number(),
        "size": ordering.group_size(),
        "so_far": ordering.running_sum(value),
        "before": ordering.lag(value),
        "after": ordering.lead(value),
    }
    expected = []
    for group in group_by(rows, lambda row: row[0]).values():
        values = [None, *(row[2] for row in group), None]
        for n, row in enumerate(group, 1):
            expected.append(
                (
                    row[1],
                    n,
                    len(group),
                    sum_non_null(values[: n + 1]),
                    values[n - 1],
                    values[n + 1],
                )
            )
    assert_same_rows(
        collect_tuples(window.apply(sliced_df, **functions).select("i", *functions)),
        expected,
        1,
    )
    assert sliced_df.where("key IS NULL").select("_slice").distinct().count() > 1


def test_labels_connected_components_of_long_chains_and_hub(
    spark, many_partitions, monkeypatch, draw
):
    monkeypatch.setattr(components, "LINKS_PER_LOT", 1)
    nodes = draw.sample(range(1500), 1500)
    edges = [
        *pairwise(nodes[:700]),
        *pairwise(sorted(nodes[700:900])),
        *((nodes[900], n) for n in nodes[900:1400]),
    ]
    labelled_df = components.label_components(
        spark.range(1500),
        "id",
        spark.createDataFrame(edges, "node long, peer long"),
        "least",
    )
    expected = [
        (node, min(members))
        for members in g.connected_components(nodes, edges)
        for node in members
    ]
    assert_same_rows(collect_tuples(labelled_df), expected, 1)


def test_nearest_source_search_crosses_blocks_and_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(distances, "LINKS_PER_BLOCK", 25)
    edges = [(node, node + 1, 1, node // 15) for node in range(60)]
    edges += [(30, leaf, 2, 99) for leaf in range(100, 170)] + [(200, 201, 1, 0)]
    nearest_df = distances.find_nearest_sources(
        spark.createDataFrame(edges, "node long, peer long, length int, place int"),
        spark.createDataFrame([(0,), (60,), (300,)], "node long"),
    )
    expected = [(node, *min((node, 0), (60 - node, 60))) for node in range(61)]
    assert_same_rows(
        collect_tuples(nearest_df),
        [*expected, *((leaf, 32, 0) for leaf in range(100, 170)), (300, 0, 300)],
        1,
    )


def test_least_cost_paths_cross_blocks_and_zero_cost_cells(spark, monkeypatch, draw):
    monkeypatch.setattr(paths, "BLOCK_SIDE", 8)
    costs = {
        (x, y): draw.choice([0.0, 0.0, 1.0, 9.0])
        for x in range(-8, 9)
        for y in range(-8, 9)
        if (x + y) % 7
    }
    endpoints = {
        "diagonal": ((-5, 6), (6, -5)),
        "flat": ((8, 0), (-8, 0)),
        "still": ((0, 0), (0, 0)),
    }
    paths_df = paths.find_least_cost_paths(
        spark.createDataFrame(
            [(name, *start, *end) for name, (start, end) in endpoints.items()],
            "id string, start_x long, start_y long, end_x long, end_y long",
        ),
        spark.createDataFrame(
            [(*cell, cost) for cell, cost in costs.items()],
            "x long, y long, cost double",
        ),
        margin=2,
        default_cost=20.0,
    )
    assert paths_df.count() == len(endpoints)
    for name, path_cost, cells in collect_tuples(paths_df):
        assert (cells[0], cells[-1], len(set(cells))) == (*endpoints[name], len(cells))
        assert all(math.dist(*step) == 1 for step in pairwise(cells))
        assert path_cost == sum(costs.get(cell, 20.0) for cell in cells)
        assert path_cost == min_path_cost(
            lambda cell: costs.get(cell, 20.0), *endpoints[name], margin=2
        )


def test_winding_path_legs_are_traced_in_two_passes(spark, monkeypatch):
    monkeypatch.setattr(paths, "BLOCK_SIDE", 3)
    callback_names = []
    original_search = paths._search
    monkeypatch.setattr(
        paths,
        "_search",
        lambda *args: callback_names.append(args[2].__name__) or original_search(*args),
    )
    expected_path = [(x, 0) for x in range(4)] + [
        (3, 1),
        (3, 2),
        (2, 2),
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 4),
        (3, 4),
        (4, 4),
    ]
    endpoints_df = spark.createDataFrame(
        [(1, 0, 0, 4, 4)], "id int, start_x long, start_y long, end_x long, end_y long"
    )
    costs_df = spark.createDataFrame(
        [(*cell, 0.5) for cell in expected_path], "x long, y long, cost double"
    )
    [(_, path_cost, cells)] = collect_tuples(
        paths.find_least_cost_paths(
            endpoints_df, costs_df, margin=0, default_cost=100.0
        )
    )
    assert (path_cost, list(cells), callback_names.count("leg")) == (
        len(expected_path) / 2,
        expected_path,
        2,
    )


def test_at_most_clamps_only_rounding_errors(spark):
    areas_df = spark.createDataFrame(
        [(99.0,), (100.000001,), (100.01,), (None,)], "area double"
    )
    assert collect_tuples(areas_df.select(at_most(col("area"), lit(100.0)))) == [
        (99.0,),
        (100.0,),
        (100.01,),
        (None,),
    ]


@pytest.mark.parametrize("scattered, piled", [(900, 450), (2, 400)])
def test_clustering_assigns_nearest_site_and_converges(
    spark, monkeypatch, draw, scattered, piled
):
    monkeypatch.setattr(clustering, "SITES_PER_BLOCK", 10)
    points = (
        [(draw.gauss(0, 300), draw.gauss(0, 100)) for _ in range(scattered)]
        + [(0.1, 0.7)] * piled
        + [(9e4, 0.0)]
    )
    clustered_df = clustering.cluster_points(
        spark.createDataFrame(points, "x double, y double"), per_site=50
    )
    site_by_point = {
        (x, y): (site, (site_x, site_y))
        for x, y, site, site_x, site_y in collect_tuples(clustered_df)
    }
    sites = dict(site_by_point.values())

    assert sorted(sites) == list(
        range(1, min(math.ceil(len(points) / 50), len(set(points))) + 1)
    )
    assert all(
        math.dist(p, site_by_point[p][1])
        == min(math.dist(p, site) for site in sites.values())
        for p in points
    )
    centroid_sse = 0.0
    for members in group_by(points, lambda point: site_by_point[point][0]).values():
        centroid = [math.fsum(axis) / len(members) for axis in zip(*members)]
        centroid_sse += sum(math.dist(point, centroid) ** 2 for point in members)
    assert centroid_sse >= 0.99 * sum(
        math.dist(point, site_by_point[point][1]) ** 2 for point in points
    )
