"""Patches: the common column type that the spatial operators use to represent an area.

A patch is `struct<ax, ay, bx, by, r, rings>` and comes in two forms:

* a *capsule*, the buffer of radius `r` around the segment from a to b. `rings` is null, so a road edge
  is shuffled as five numbers and its geometry is built only in the task that measures it;
* a *region*, the area inside `rings` under the even-odd rule. a and b are the corners of its bounding
  box and `r` is 0.

Bounding boxes are `struct<x0, y0, x1, y1>`. Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, struct

# Margin in metres added to every coarse filter, so rounding errors never drop geometries that only touch.
TOLERANCE = 1e-6

_RINGS_TYPE = "array<array<struct<x:double,y:double>>>"


def capsule_patch(edge: str, radius: str) -> Column:
    """Build the capsule patch that buffers an edge by `radius`."""
    return expr(f"""named_struct(
        'ax', {edge}.ax, 'ay', {edge}.ay, 'bx', {edge}.bx, 'by', {edge}.by,
        'r', double({radius}), 'rings', cast(NULL AS {_RINGS_TYPE}))""")


def region_patch(polygons: str = "geom.polygons") -> Column:
    """Build a region patch from an array of polygons."""
    points = f"flatten(flatten({polygons}))"
    return expr(f"""named_struct(
        'ax', array_min({points}.x), 'ay', array_min({points}.y),
        'bx', array_max({points}.x), 'by', array_max({points}.y),
        'r', 0D, 'rings', flatten({polygons}))""")


def region_bbox(patch: str) -> Column:
    """Return the bounding box of a region."""
    return expr(
        f"named_struct('x0', {patch}.ax, 'y0', {patch}.ay, 'x1', {patch}.bx, 'y1', {patch}.by)"
    )


def patches_bbox(patches: str) -> Column:
    """Return the bounding box of an array of patches, or a zero-size box if the array is empty."""
    min_sql = "coalesce(array_min(transform({0}, p -> least(p.a{1}, p.b{1}) - p.r)), 0D)".format
    max_sql = "coalesce(array_max(transform({0}, p -> greatest(p.a{1}, p.b{1}) + p.r)), 0D)".format
    return expr(f"""named_struct(
        'x0', {min_sql(patches, "x")}, 'y0', {min_sql(patches, "y")},
        'x1', {max_sql(patches, "x")}, 'y1', {max_sql(patches, "y")})""")


def may_intersect(patch: str, bbox: str) -> Column:
    """Check whether a patch may intersect a box, using a separating axis test on x, y and a capsule's normal."""
    return expr(_may_intersect_sql(patch, bbox))


def filter_by_bbox(patches: str, bbox: str) -> Column:
    """Filter an array of patches to those that may intersect a bounding box."""
    return expr(f"filter({patches}, p -> {_may_intersect_sql('p', bbox)})")


def bbox_intersection(left: Column, right: Column) -> Column:
    """Return the intersection of two bounding boxes; its bounds are inverted if they are disjoint."""
    return struct(
        *(greatest(left[bound], right[bound]).alias(bound) for bound in ("x0", "y0")),
        *(least(left[bound], right[bound]).alias(bound) for bound in ("x1", "y1")),
    )


def _may_intersect_sql(p: str, bbox: str) -> str:
    radius = f"({p}.r + {TOLERANCE})"
    dx = f"({p}.bx - {p}.ax)"
    dy = f"({p}.by - {p}.ay)"
    centre_offset = f"abs({dx} * ({bbox}.y0 + {bbox}.y1 - 2 * {p}.ay) - {dy} * ({bbox}.x0 + {bbox}.x1 - 2 * {p}.ax))"
    projected_extent = (
        f"abs({dx}) * ({bbox}.y1 - {bbox}.y0) + abs({dy}) * ({bbox}.x1 - {bbox}.x0)"
    )
    return f"""
        least({p}.ax, {p}.bx) - {radius} <= {bbox}.x1 AND greatest({p}.ax, {p}.bx) + {radius} >= {bbox}.x0 AND
        least({p}.ay, {p}.by) - {radius} <= {bbox}.y1 AND greatest({p}.ay, {p}.by) + {radius} >= {bbox}.y0 AND
        ({p}.rings IS NOT NULL OR {centre_offset} <= {projected_extent} + 2 * {radius} * hypot({dx}, {dy}))"""
