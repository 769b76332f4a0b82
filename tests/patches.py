"""Patch builders and their brute-force reference geometry for kernel and operator tests."""

from tests.brute import geometry as g
from tests.village import make_points

PATCH_SCHEMA = "struct<ax:double,ay:double,bx:double,by:double,r:double,rings:array<array<struct<x:double,y:double>>>>"


def capsule_patch(start, end, radius):
    return dict(
        zip(("ax", "ay", "bx", "by", "r"), map(float, (*start, *end, radius))),
        rings=None,
    )


def region_patch(*rings):
    rings = [[(float(x), float(y)) for x, y in ring] for ring in rings]
    return dict(
        zip(("ax", "ay", "bx", "by"), g.Region([rings]).box),
        r=0.0,
        rings=[make_points(ring) for ring in rings],
    )


def to_convex_polygons(patches):
    """Decompose the patches into convex polygons with the same union."""
    return [
        polygon
        for patch in patches
        for polygon in (
            g.Region.of({"polygons": [patch["rings"]]}).parts
            if patch["rings"]
            else [
                g.buffer_segment(
                    (patch["ax"], patch["ay"]), (patch["bx"], patch["by"]), patch["r"]
                )
            ]
        )
    ]
