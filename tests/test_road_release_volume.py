"""Test how often the road release stream shuffles and writes the geometries of a synthetic map."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.compare import collect_tuples
from tests.patches import PATCH_SCHEMA, capsule_patch, region_patch
from tests.shuffles import shuffles
from tests.village import make_centre_line, make_rectangular_plot
from wayleave.operators import cover
from wayleave.plans import layers
from wayleave.sources import store as stores
from wayleave.sources.registry import Registry
from wayleave.streaming.feed import Feed, finish
from wayleave.streaming.takings import follow_road_releases

NUM_FIELDS = 1000


@pytest.fixture(scope="module")
def registry(spark, make_tables):
    fields = [
        (str(n), make_rectangular_plot(100 * n, 0, 100 * n + 50, 50))
        for n in range(NUM_FIELDS)
    ]
    fields += [
        ("1", make_rectangular_plot(100, 0, 120, 50)),
        ("2", None),
        (None, make_rectangular_plot(0, 0, 9, 9)),
    ]
    line = make_centre_line([(-20, 25), (270, 25)])
    tables = {
        "field_geom": [
            {"gid": gid, "num": num, "geom": geom}
            for gid, (num, geom) in enumerate(fields)
        ],
        "road": [{"gid": 1, "width": 10, "geom": line}],
    }
    return Registry.open(spark, make_tables(tables))


def test_multi_bucket_map_is_written_once(registry, store, monkeypatch):
    monkeypatch.setattr(stores, "BYTES_PER_BUCKET", 8000)
    finish(
        follow_road_releases(
            registry, Feed.replay(registry, "road", "gid", batches=1), store
        )
    )
    takings_df = store.read("road_takings").select(
        "num", F.round("area", 5), "sections"
    )
    assert sorted(collect_tuples(takings_df)) == [
        ("0", 500.0, 1),
        ("1", 200.0, 1),
        ("2", 500.0, 1),
    ]
    files = list(Path(store.folder.locate("mapped_shapes")).rglob("*.parquet"))
    assert len({file.parent for file in files}) > 1
    assert sum(pq.read_metadata(file).num_rows for file in files) == NUM_FIELDS


def test_wide_columns_are_shuffled_only_for_duplicate_keys(spark, registry):
    width = 2000
    wide_col = expr(f"rpad(string(gid), {width}) AS wide")
    with shuffles(spark) as shuffle_metrics:
        actual = collect_tuples(layers.current_outlines(registry, wide_col))
    assert sorted(actual) == sorted(
        collect_tuples(layers.current_shapes(registry, wide_col))
    )
    assert 0 < shuffle_metrics.bytes < NUM_FIELDS * width / 10


@pytest.mark.parametrize("by", [[], ["road"]])
def test_large_cover_does_not_reshuffle_shapes_per_patch(spark, monkeypatch, by):
    num_roads, num_points = 20, 200
    if by:
        monkeypatch.setattr(cover, "PATCHES_PER_CELL", num_roads // 2)
    segments = [
        (n, capsule_patch((10, 15 + 9 * n), (240, 15 + 9 * n), 2))
        for n in range(num_roads)
    ]
    corridor = cover.build_cover(
        spark.createDataFrame(segments, f"road int, patch {PATCH_SCHEMA}"), by
    )
    plots = [
        (
            x,
            region_patch(
                [
                    *((x, 10 + y) for y in range(num_points)),
                    (x + 5, 9 + num_points),
                    (x + 5, 10),
                    (x, 10),
                ]
            ),
        )
        for x in range(20, 220, 10)
    ]
    shapes_df = spark.createDataFrame(plots, f"x int, shape {PATCH_SCHEMA}")
    monkeypatch.setattr(cover, "BROADCAST_BYTES", corridor.size_in_bytes - 1)
    with shuffles(spark) as shuffle_metrics:
        actual = collect_tuples(
            corridor.intersect(shapes_df).select(*by, "x", F.round("area", 5))
        )
    expected_per_road = [(n, x, 20.0) for n in range(num_roads) for x, _ in plots]
    expected_dissolved = [(x, 20.0 * num_roads) for x, _ in plots]
    assert sorted(actual) == (expected_per_road if by else expected_dissolved)
    assert 0 < shuffle_metrics.bytes < 4 * len(plots) * num_points * 32
