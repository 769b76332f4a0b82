"""Test that Sieve has no false negatives and filters out shapes far from a large cover before the shuffle."""

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_tuples
from tests.patches import PATCH_SCHEMA, capsule_patch, region_patch
from tests.shuffles import shuffles
from tests.village import box
from wayleave.operators import cover
from wayleave.operators.sieve import Sieve


@pytest.mark.parametrize(
    "most_bytes, most_passing", [(None, 1400), (640, 10_001), (0, 10_001)]
)
def test_sieve_of_any_size_splits_rows_without_false_negatives(
    spark, most_bytes, most_passing
):
    df = spark.range(-1, 10_000).selectExpr("nullif(id, -1) AS key")
    sieve = Sieve.of(
        df.where("key IS NULL OR key % 10 = 0"), ["key"], most_bytes=most_bytes
    )
    passing_keys, rejected_keys = (
        [key for (key,) in subset_df.collect()]
        for subset_df in (sieve.passing(df), sieve.others(df))
    )
    assert {None, *range(0, 10_000, 10)} <= set(passing_keys) and len(
        passing_keys
    ) <= most_passing
    assert (
        len(passing_keys + rejected_keys)
        == len({*passing_keys, *rejected_keys})
        == 10_001
    )


def test_cover_above_broadcast_threshold_shuffles_only_nearby_shapes(
    spark, monkeypatch
):
    segments = [
        (capsule_patch((n, n / 2), (n + 100, n / 2 + 50), 5),)
        for n in range(-1000, 1000, 100)
    ]
    segments.append((capsule_patch((-300, 245), (300, 245), 5),))
    corridor = cover.build_cover(
        spark.createDataFrame(segments, f"patch {PATCH_SCHEMA}")
    )
    offsets = range(-1000, 1000, 25)
    plots = [
        (x, y, region_patch(box(x, y, x + 25, y + 25)))
        for x in offsets
        for y in offsets
    ]
    shapes_df = spark.createDataFrame(plots, f"x int, y int, shape {PATCH_SCHEMA}")

    def collect_intersections() -> list[tuple]:
        return sorted(
            collect_tuples(
                corridor.intersect(shapes_df).select("x", "y", F.round("area", 5))
            )
        )

    expected = collect_intersections()
    monkeypatch.setattr(cover, "BROADCAST_BYTES", corridor.size_in_bytes - 1)
    with shuffles(spark) as shuffle_metrics:
        assert collect_intersections() == expected
    assert (0, 250, 0.0) in expected and 0 < shuffle_metrics.rows < len(plots) / 2
