"""Reference geometry based on half-plane clipping of convex polygons, a method the library doesn't use.

Points are (x, y) tuples. *Parts* are non-overlapping convex polygons with counterclockwise winding.
"""

import math
from fractions import Fraction
from functools import cached_property
from itertools import combinations, pairwise

EPSILON = 1e-8


def orientation(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def to_fractions(points):
    return [tuple(map(Fraction, point)) for point in points]


def between(a, b, t):
    return a[0] + (b[0] - a[0]) * t, a[1] + (b[1] - a[1]) * t


def polygon_edges(polygon):
    return list(pairwise([*polygon, polygon[0]]))


def shoelace(ring):
    return abs(sum(orientation(ring[0], a, b) for a, b in pairwise(ring))) / 2


def area(parts):
    return sum(map(shoelace, parts), 0.0)


def bounding_box(points):
    xs, ys = zip(*points)
    return min(xs), min(ys), max(xs), max(ys)


def boxes_intersect(a, b, margin=1e-6):
    return (
        a[0] <= b[2] + margin
        and b[0] <= a[2] + margin
        and a[1] <= b[3] + margin
        and b[1] <= a[3] + margin
    )


def rectangle(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


def covering_cells(box, size):
    """Yield the (column, row) index and corners of each grid cell that covers part of a bounding box."""
    x0, y0, x1, y1 = (math.floor(value / size) for value in box)
    for x in range(x0, x1 + 1):
        for y in range(y0, y1 + 1):
            yield (x, y), rectangle(x * size, y * size, (x + 1) * size, (y + 1) * size)


def split_by_line(polygon, a, b):
    """Split a convex polygon into the parts left and right of the line from `a` to `b`. An empty side is None."""
    offsets = [orientation(a, b, p) / math.dist(a, b) for p in polygon]
    if min(offsets) >= -EPSILON:
        return polygon, None
    if max(offsets) <= EPSILON:
        return None, polygon
    left, right = [], []
    for (p, p_offset), (q, q_offset) in polygon_edges(list(zip(polygon, offsets))):
        if p_offset >= -EPSILON:
            left.append(p)
        if p_offset <= EPSILON:
            right.append(p)
        if min(p_offset, q_offset) < -EPSILON and max(p_offset, q_offset) > EPSILON:
            left.append(between(p, q, p_offset / (p_offset - q_offset)))
            right.append(left[-1])
    return left, right


def split_by_polygons(parts, clip_polygons):
    """Split `parts` into the fragments inside any of the convex clip polygons and those outside all of them."""
    inside, outside = [], [(part, bounding_box(part)) for part in parts]
    for clip_polygon in clip_polygons:
        box = bounding_box(clip_polygon)
        lines = polygon_edges(clip_polygon)
        remaining = []
        for part, part_box in outside:
            clipped = part if boxes_intersect(part_box, box) else None
            outside_fragments = []
            for a, b in lines:
                if clipped is None:
                    break
                clipped, fragment = split_by_line(clipped, a, b)
                if fragment:
                    outside_fragments.append((fragment, bounding_box(fragment)))
            if clipped:
                inside.append(clipped)
            remaining += outside_fragments if clipped else [(part, part_box)]
        outside = remaining
    return inside, [part for part, _ in outside]


def intersect_parts(parts, clip_polygons):
    return split_by_polygons(parts, clip_polygons)[0]


def union_polygons(polygons):
    """Return the union of convex polygons as non-overlapping parts."""
    boxes = [bounding_box(polygon) for polygon in polygons]
    return [
        part
        for i, polygon in enumerate(polygons)
        for part in split_by_polygons(
            [polygon],
            [
                polygons[j]
                for j in reversed(range(i))
                if boxes_intersect(boxes[i], boxes[j])
            ],
        )[1]
    ]


def shared_boundary_length(polygon_a, polygon_b):
    length = 0.0
    for p in polygon_edges(polygon_a):
        for q in polygon_edges(polygon_b):
            (c, d), (a, b) = sorted((p, q), key=lambda edge: math.dist(*edge))
            edge_length = math.dist(a, b)
            if (
                edge_length
                and max(abs(orientation(a, b, c)), abs(orientation(a, b, d)))
                <= 10 * EPSILON * edge_length
            ):
                projections = sorted(
                    ((e[0] - a[0]) * (b[0] - a[0]) + (e[1] - a[1]) * (b[1] - a[1]))
                    / edge_length
                    for e in (c, d)
                )
                length += max(
                    0.0, min(projections[1], edge_length) - max(projections[0], 0.0)
                )
    return length


def find_adjacent_pairs(parts):
    boxes = [bounding_box(part) for part in parts]
    pairs = (
        (i, j)
        for i, j in combinations(range(len(parts)), 2)
        if boxes_intersect(boxes[i], boxes[j])
    )
    return [
        (i, j) for i, j in pairs if shared_boundary_length(parts[i], parts[j]) > 1e-6
    ]


def intersection_perimeter(region, convex_polygons):
    """Return the perimeter of a region's intersection with a union of convex polygons.

    The boundary is found with exact arithmetic. Edges are split at every intersection, and a resulting
    segment is on the boundary if exactly one of its sides is inside.
    """
    float_edges = {
        *region.edges,
        *(line for polygon in convex_polygons for line in polygon_edges(polygon)),
    }
    edges_with_boxes = [
        (to_fractions(edge), bounding_box(edge))
        for edge in float_edges
        if boxes_intersect(bounding_box(edge), region.box)
    ]
    clip_polygons = [
        (polygon_edges(polygon), bounding_box(polygon)) for polygon in convex_polygons
    ]

    def is_inside(p):
        float_point = float(p[0]), float(p[1])

        def is_left(line):
            offset = orientation(*line, float_point)
            return (
                offset if abs(offset) > 1e-4 else orientation(*to_fractions(line), p)
            ) > 0

        spanning_edges = (
            (a, b) for a, b in region.edges if (a[1] > p[1]) != (b[1] > p[1])
        )
        is_covered = any(
            all(map(is_left, lines))
            for lines, box in clip_polygons
            if boxes_intersect(box, float_point * 2)
        )
        return (
            is_covered
            and sum(is_left((a, b)) == (b[1] > a[1]) for a, b in spanning_edges) % 2
            == 1
        )

    segments = set()
    for (a, b), box in edges_with_boxes:
        candidates = [
            other
            for other, other_box in edges_with_boxes
            if boxes_intersect(box, other_box)
        ]
        split_points = {
            end
            for other in candidates
            for end in other
            if min(a, b) <= end <= max(a, b) and orientation(a, b, end) == 0
        }
        split_points |= {
            between(
                a, b, orientation(*q, a) / (orientation(*q, a) - orientation(*q, b))
            )
            for q in candidates
            if segments_cross((a, b), q)
        }
        segments.update(pairwise(sorted(split_points)))

    def offset_midpoint(a, b):
        (x, y), epsilon = between(a, b, Fraction(1, 2)), Fraction(1, 10**40)
        return x + (a[1] - b[1]) * epsilon, y + (b[0] - a[0]) * epsilon

    return sum(
        (
            math.dist(a, b)
            for a, b in segments
            if is_inside(offset_midpoint(a, b)) != is_inside(offset_midpoint(b, a))
        ),
        0.0,
    )


def connected_components(nodes, edges):
    """Return the connected components of an undirected graph as lists of nodes."""
    component_by_node = {node: [node] for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger += smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(members): members for members in component_by_node.values()}.values()
    )


def find_connected_pieces(parts):
    components = (
        [parts[i] for i in members]
        for members in connected_components(
            range(len(parts)), find_adjacent_pairs(parts)
        )
    )
    return [component for component in components if area(component) >= 1]


def point_segment_distance(p, a, b):
    length_squared = math.dist(a, b) ** 2
    t = (
        ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])) / length_squared
        if length_squared
        else 0.0
    )
    return math.dist(p, between(a, b, min(max(t, 0.0), 1.0)))


def segments_cross(p, q):
    return (
        orientation(*p, q[0]) * orientation(*p, q[1]) < 0
        and orientation(*q, p[0]) * orientation(*q, p[1]) < 0
    )


def edge_distance(p, q):
    if segments_cross(p, q):
        return 0.0
    return min(
        point_segment_distance(end, *edge)
        for edge, ends in ((p, q), (q, p))
        for end in ends
    )


def buffer_segment(a, b, radius):
    heading = math.atan2(b[1] - a[1], b[0] - a[0])
    return [
        (end[0] + radius * math.cos(angle), end[1] + radius * math.sin(angle))
        for end, start_angle in ((b, heading - math.pi / 2), (a, heading + math.pi / 2))
        for angle in (start_angle + math.pi * i / 16 for i in range(17))
    ]


class Region:
    """A set of closed rings whose interior is defined by the even-odd rule."""

    def __init__(self, polygons):
        self.polygons = polygons
        self.rings = [ring for polygon in polygons for ring in polygon]
        self.steps = [segment for ring in self.rings for segment in pairwise(ring)]
        self.edges = [(a, b) for a, b in self.steps if a != b]
        self.whole_area = sum(
            (shoelace(polygon[0]) - area(polygon[1:]) for polygon in polygons), 0.0
        )

    @classmethod
    def of(cls, geom):
        return cls(
            [
                [[(p["x"], p["y"]) for p in ring] for ring in polygon]
                for polygon in geom["polygons"]
            ]
        )

    @cached_property
    def box(self):
        return bounding_box([point for ring in self.rings for point in ring])

    @cached_property
    def parts(self):
        """Decompose the region into convex parts by binary space partitioning of its bounding box along its edges."""
        interior_cells = []
        stack = [(rectangle(*self.box), self.edges)] if self.edges else []
        while stack:
            cell, edges = stack.pop()
            if not edges:
                if shoelace(cell) > 0 and self.encloses(
                    [sum(axis) / len(cell) for axis in zip(*cell)]
                ):
                    interior_cells.append(cell)
                continue
            line = edges[len(edges) // 2]
            left, right = [], []
            for p, q in edges:
                p_offset, q_offset = (
                    orientation(*line, end) / math.dist(*line) for end in (p, q)
                )
                if p_offset > q_offset:
                    p, q, p_offset, q_offset = q, p, q_offset, p_offset
                split_point = (
                    between(p, q, p_offset / (p_offset - q_offset))
                    if p_offset < -EPSILON and q_offset > EPSILON
                    else None
                )
                if q_offset > EPSILON:
                    left.append((split_point or p, q))
                if p_offset < -EPSILON:
                    right.append((p, split_point or q))
            stack += [
                (child, child_edges)
                for child, child_edges in zip(split_by_line(cell, *line), (left, right))
                if child
            ]
        return interior_cells

    def inside(self, convex_polygons):
        return intersect_parts(self.parts, convex_polygons)

    def encloses(self, p):
        spanning_edges = (
            (a, b) for a, b in self.edges if (a[1] > p[1]) != (b[1] > p[1])
        )
        return (
            sum((orientation(a, b, p) > 0) == (b[1] > a[1]) for a, b in spanning_edges)
            % 2
            == 1
        )

    def holds(self, p):
        return self.encloses(p) or any(
            point_segment_distance(p, *segment) <= EPSILON for segment in self.steps
        )

    def meets(self, convex_polygon):
        box = bounding_box(convex_polygon)
        lines = polygon_edges(convex_polygon)
        if not boxes_intersect(self.box, box):
            return False
        candidates = [
            segment
            for segment in self.steps
            if boxes_intersect(bounding_box(segment), box)
        ]
        if self.encloses(convex_polygon[0]) or any(
            all(orientation(*line, segment[0]) >= 0 for line in lines)
            for segment in candidates
        ):
            return True
        return any(
            edge_distance(segment, line) <= EPSILON
            for segment in candidates
            for line in lines
        )

    def stretches(self, a, b):
        """Return the closed intervals of the edge from `a` to `b` that lie in the region, in metres from `a`."""
        length, breakpoints = math.dist(a, b), {0.0, 1.0}
        for p, q in self.steps:
            if segments_cross((a, b), (p, q)):
                breakpoints.add(
                    orientation(p, q, a) / (orientation(p, q, a) - orientation(p, q, b))
                )
            if point_segment_distance(p, a, b) <= EPSILON:
                breakpoints.add(math.dist(a, p) / length)
        intervals = [*pairwise(sorted(breakpoints)), *((t, t) for t in breakpoints)]
        return [
            (s * length, t * length)
            for s, t in intervals
            if self.holds(between(a, b, (s + t) / 2))
        ]
