"""Validation and measurement of geometries stored as nested arrays of points.

An outline is `struct<srid, polygons>` (nested as polygons, rings, points) and a centre line is
`struct<srid, lines>`. Arguments of type `str` are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, least, when

SRID = 32618

# Only finite values give zero when multiplied by zero; NaN and infinity give NaN.
_FINITE_POINTS = "forall(r, p -> p.x * 0D + p.y * 0D = 0D)"


def outline_is_well_formed(geom: str = "geom") -> Column:
    """Check for the expected SRID, no null or empty parts, finite points and closed rings of at least four points."""
    ring_check = f"if(size(r) >= 4, r[0] = r[size(r) - 1] AND {_FINITE_POINTS}, false)"
    return _is_well_formed(
        geom,
        "polygons",
        f"rings -> size(rings) > 0 AND forall(rings, r -> {ring_check})",
    )


def line_is_well_formed(geom: str = "geom") -> Column:
    """Check for the expected SRID, no null or empty parts, finite points and lines of at least two points."""
    return _is_well_formed(geom, "lines", f"r -> size(r) >= 2 AND {_FINITE_POINTS}")


def outline_defect(geom: str = "geom") -> Column:
    """Return an outline's first validation error, or null if it is well-formed."""
    levels = [f"{geom}.polygons", f"flatten({geom}.polygons)"]
    return when(
        ~outline_is_well_formed(geom), _first_defect(geom, levels, fewest_points=4)
    )


def line_defect(geom: str = "geom") -> Column:
    """Return a centre line's first validation error, or null if it is well-formed."""
    return when(
        ~line_is_well_formed(geom),
        _first_defect(geom, [f"{geom}.lines"], fewest_points=2),
    )


def multipolygon(polygons: str) -> Column:
    """Wrap an array of polygons as an outline in the map's coordinate system."""
    return expr(f"named_struct('srid', {SRID}, 'polygons', {polygons})")


def polygon_areas(polygons: str) -> Column:
    """Return each polygon's area: the absolute shoelace area of its exterior ring minus those of its holes."""
    return expr(f"transform({polygons}, rings -> {_polygon_area_sql()})")


def whole_area(polygons: str = "geom.polygons") -> Column:
    """Return the total shoelace area of the polygons, regardless of ring orientation."""
    return expr(_array_sum_sql(polygons, "rings", _polygon_area_sql()))


def path_length(paths: str) -> Column:
    """Return the total length of an array of lines or rings."""
    length = _array_sum_sql(
        "sequence(1, size(r) - 1)",
        "i",
        "hypot(r[i].x - r[i - 1].x, r[i].y - r[i - 1].y)",
    )
    return expr(_array_sum_sql(paths, "r", length))


def perimeter(polygons: str = "geom.polygons") -> Column:
    """Return the total length of all rings, including holes."""
    return path_length(f"flatten({polygons})")


def steps(paths: str) -> Column:
    """Return the segments between consecutive points of lines or rings, as `struct<ax, ay, bx, by>`."""
    return expr(_steps(paths))


def edges(paths: str) -> Column:
    """Return the segments of non-zero length."""
    return expr(
        f"filter({_steps(paths)}, step -> step.ax != step.bx OR step.ay != step.by)"
    )


def segment_distance(left: str, right: str) -> Column:
    """Return the minimum distance between two segments, assuming they don't cross."""
    pairs = ((left, right), (right, left))
    return least(
        *(
            point_segment_distance(segment, f"{other}.{end}x", f"{other}.{end}y")
            for segment, other in pairs
            for end in "ab"
        )
    )


def point_segment_distance(segment: str, x: str, y: str) -> Column:
    """Return the minimum distance from a point to a segment."""
    dx = f"({segment}.bx - {segment}.ax)"
    dy = f"({segment}.by - {segment}.ay)"
    px = f"({x} - {segment}.ax)"
    py = f"({y} - {segment}.ay)"
    projection = f"least(greatest(try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy}), 0D), 1D)"
    return expr(f"hypot({px} - {projection} * {dx}, {py} - {projection} * {dy})")


def _steps(paths: str) -> str:
    segment = (
        "named_struct('ax', r[i - 1].x, 'ay', r[i - 1].y, 'bx', r[i].x, 'by', r[i].y)"
    )
    return f"flatten(transform({paths}, r -> transform(sequence(1, size(r) - 1), i -> {segment})))"


def _is_well_formed(geom: str, field: str, predicate: str) -> Column:
    return expr(
        f"({geom}.srid = {SRID} AND size({geom}.{field}) > 0 AND forall({geom}.{field}, {predicate})) IS TRUE"
    )


def _first_defect(geom: str, levels: list[str], fewest_points: int) -> Column:
    has_empty = " OR ".join(
        f"exists({level}, part -> part IS NULL OR size(part) = 0)" for level in levels
    )
    return expr(f"""
        CASE WHEN {geom} IS NULL THEN 'null_geom'
             WHEN NOT {geom}.srid <=> {SRID} THEN 'wrong_srid'
             WHEN {levels[0]} IS NULL OR size({levels[0]}) = 0 OR {has_empty} THEN 'empty'
             WHEN forall({levels[-1]}, r -> {_FINITE_POINTS}) IS NOT TRUE THEN 'bad_point'
             WHEN exists({levels[-1]}, r -> size(r) < {fewest_points}) THEN 'too_few_points'
             ELSE 'open_ring'
        END""")


def _polygon_area_sql() -> str:
    # Measuring x from the ring's first point avoids multiplying coordinates in the millions.
    twice_area = _array_sum_sql(
        "sequence(1, size(r) - 2)", "i", "(r[i].x - r[0].x) * (r[i + 1].y - r[i - 1].y)"
    )
    return _array_sum_sql(
        f"transform(rings, (r, n) -> if(n = 0, 0.5D, -0.5D) * abs({twice_area}))",
        "area",
        "area",
    )


def _array_sum_sql(items: str, item: str, term: str) -> str:
    return f"aggregate({items}, 0D, (total, {item}) -> total + {term})"
