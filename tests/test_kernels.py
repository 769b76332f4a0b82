"""Test the array kernels without Spark. Vertices lie on a coarse grid so that shared edges and vertices are common."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute import geometry as g
from tests.patches import capsule_patch, to_convex_polygons, region_patch
from tests.village import box, ring
from wayleave.kernels.arrays import component_roots
from wayleave.kernels.means import refine_clusters
from wayleave.kernels.measures import Area, Crossings, Meets, Outline, measure_batch

POINT_TYPE = pa.struct([("x", pa.float64()), ("y", pa.float64())])
NUMERIC_FIELDS = [(name, pa.float64()) for name in ("ax", "ay", "bx", "by", "r")]
PATCH_LIST_TYPE = pa.list_(
    pa.struct([*NUMERIC_FIELDS, ("rings", pa.list_(pa.list_(POINT_TYPE)))])
)
WIDE_WINDOW = (-50.0, -50.0, 200.0, 200.0)

vertex_strategy = st.tuples(st.integers(0, 6), st.integers(0, 6)).map(
    lambda p: (5.0 * p[0], 5.0 * p[1])
)
rings_strategy = st.lists(
    st.lists(vertex_strategy, min_size=3, max_size=7).map(
        lambda vertices: ring(*vertices)
    ),
    min_size=1,
    max_size=2,
)
region_strategy = rings_strategy.map(lambda rings: region_patch(*rings))
roads = st.tuples(vertex_strategy, vertex_strategy, st.sampled_from([1, 5])).filter(
    lambda road: road[0] != road[1]
)
capsules = roads.map(lambda road: capsule_patch(*road))
windows = st.sampled_from(
    [WIDE_WINDOW, (5.0, 10.0, 25.0, 20.0), (3.3, 0.0, 17.1, 30.0)]
)
hypothesis_settings = settings(
    max_examples=120, deadline=None, derandomize=True, database=None
)


def measure_rows(rows, window=WIDE_WINDOW, **measures):
    """Compute the given measures for rows with two layers, `a` and `b`."""
    layers = [pa.array([row[i] for row in rows], PATCH_LIST_TYPE) for i in (0, 1)]
    window_array = pa.array([dict(zip(("x0", "y0", "x1", "y1"), window))] * len(rows))
    batch = pa.RecordBatch.from_arrays([*layers, window_array], ["a", "b", "window"])
    return [
        row
        for result_batch in measure_batch(batch, ["a", "b"], [], measures)
        for row in result_batch.to_pylist()
    ]


def test_straight_road_area_matches_formula():
    [actual] = measure_rows(
        [([capsule_patch((0, 0), (100, 0), 5)], [])], area=Area("a")
    )
    assert actual["area"] == pytest.approx(1078.0361288)


def test_area_excludes_holes_and_counts_duplicate_patches_once():
    band = region_patch(ring((0, -1), (11, 10), (10, 11), (-1, 0)))
    row = [region_patch(box(0, 0, 10, 10), box(4, 4, 6, 6))], [
        band,
        band,
        region_patch(box(8, -5, 9, 15)),
    ]
    assert measure_rows([row], area=Area("a", "b")) == [{"area": 24.0}]


def test_empty_and_null_layers_are_treated_as_empty_geometry():
    actual = measure_rows(
        [([], None)], area=Area("a", "b"), meets=Meets("a", "b"), polygons=Outline("a")
    )
    assert actual == [{"area": 0.0, "meets": False, "polygons": []}]


@hypothesis_settings
@given(
    st.lists(region_strategy, min_size=1, max_size=2),
    st.lists(region_strategy | capsules, max_size=3),
    windows,
)
def test_areas_and_outlines_match_brute_force(a, b, window):
    split_parts = g.split_by_polygons(
        g.intersect_parts(
            g.union_polygons(to_convex_polygons(a)), [g.rectangle(*window)]
        ),
        to_convex_polygons(b),
    )
    for parts, layers, outside in zip(split_parts, (["a", "b"], ["a"]), (None, "b")):
        measures = {
            "area": Area(*layers, outside=outside),
            "polygons": Outline(*layers, outside=outside),
        }
        [actual] = measure_rows([(a, b)], window, **measures)
        polygon_areas = [
            g.Region.of({"polygons": [polygon]}).whole_area
            for polygon in actual["polygons"]
        ]
        component_areas = [
            g.area(parts[i] for i in members)
            for members in g.connected_components(
                range(len(parts)), g.find_adjacent_pairs(parts)
            )
        ]
        assert actual["area"] == pytest.approx(g.area(parts), abs=1e-6)
        assert sorted(polygon_areas) == pytest.approx(sorted(component_areas), abs=1e-6)


@hypothesis_settings
@given(rings_strategy, st.lists(capsules, min_size=1, max_size=2))
def test_intersection_predicate_matches_brute_force(rings, strips):
    [actual] = measure_rows([([region_patch(*rings)], strips)], meets=Meets("a", "b"))
    assert actual["meets"] == any(
        map(g.Region([rings]).meets, to_convex_polygons(strips))
    )


@hypothesis_settings
@given(st.lists(rings_strategy, min_size=1, max_size=4))
def test_self_intersection_counts_match_brute_force(shapes):
    actual = measure_rows(
        [([region_patch(*rings)], []) for rings in shapes], crossings=Crossings("a")
    )
    expected = [
        sum(
            g.segments_cross(*pair) for pair in combinations(g.Region([rings]).edges, 2)
        )
        for rings in shapes
    ]
    assert [row["crossings"] for row in actual] == expected


@hypothesis_settings
@given(rings_strategy, st.lists(roads, min_size=1, max_size=4))
def test_measures_are_invariant_to_translation_reversal_and_duplication(
    rings, road_segments
):
    def translate(point):
        return point[0] + 320_000.125, point[1] + 4_100_000.5

    original = [region_patch(*rings)], [capsule_patch(*road) for road in road_segments]
    transformed = (
        [
            region_patch(
                *(
                    [translate(point) for point in reversed(vertices)]
                    for vertices in rings
                )
            )
        ],
        [
            capsule_patch(translate(b), translate(a), radius)
            for a, b, radius in road_segments
        ]
        * 7,
    )
    measures = {"area": Area("a", "b"), "meets": Meets("a", "b")}
    [expected] = measure_rows([original], **measures)
    [actual] = measure_rows(
        [transformed],
        translate(WIDE_WINDOW[:2]) + translate(WIDE_WINDOW[2:]),
        **measures,
    )
    assert actual == pytest.approx(expected, abs=1e-6)


@hypothesis_settings
@given(
    st.lists(rings_strategy, min_size=1, max_size=6),
    st.sampled_from([0.3, 1e-3, 1e-4, 1e-6]),
)
def test_vertices_on_nearly_vertical_edges_still_separate_polygons(shapes, angle):
    def rotate_and_translate(x, y):
        cos, sin = math.cos(angle), math.sin(angle)
        return 325_000.123 + cos * x - sin * y, 4_105_000.456 + sin * x + cos * y

    def compute_polygon_areas(transform, window):
        rows = [
            (
                [
                    region_patch(
                        *(
                            [transform(*point) for point in vertices]
                            for vertices in rings
                        )
                    )
                ],
                [],
            )
            for rings in shapes
        ]
        polygons = (
            polygon
            for row in measure_rows(rows, window, polygons=Outline("a"))
            for polygon in row["polygons"]
        )
        return sorted(
            area
            for polygon in polygons
            if (area := g.Region.of({"polygons": [polygon]}).whole_area) > 1e-3
        )

    expected = compute_polygon_areas(lambda x, y: (x, y), WIDE_WINDOW)
    assert compute_polygon_areas(
        rotate_and_translate, (324_900.0, 4_104_900.0, 325_100.0, 4_105_100.0)
    ) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("scatter", [0.001, 30.0])
def test_overlapping_capsule_area_matches_brute_force(scatter):
    segments = np.random.default_rng(1).uniform(-scatter, scatter, (40, 4)) + (
        20,
        20,
        90,
        60,
    )
    patches = [
        capsule_patch(segment[:2], segment[2:], 6) for segment in segments.tolist()
    ]
    [actual] = measure_rows([(patches, [])], area=Area("a"))
    assert actual["area"] == pytest.approx(
        g.area(g.union_polygons(to_convex_polygons(patches))), abs=1e-5
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_component_root_is_minimum_node_id(edges):
    roots = component_roots(30, *np.array(edges).T)
    assert all(
        roots[node] == min(members)
        for members in g.connected_components(range(30), edges)
        for node in members
    )


def test_refine_clusters_leaves_no_empty_clusters():
    x = np.array([0.0, 1.0, 100.0, 101.0])
    assert set(refine_clusters(x, np.zeros(4), np.ones(4), np.array([7, 8, 8, 9]))) == {
        7,
        8,
        9,
    }
