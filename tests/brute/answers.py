"""Expected rows for every query with a unique correct result, as tuples in column order."""

import hashlib
import heapq
import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import combinations

from tests.brute import geometry as g
from tests.brute.world import (
    ATTRIBUTE_ENTITIES,
    ENTITIES,
    KINDS,
    Road,
    Row,
    find_geometry_defect,
    group_by,
    lot,
    product_or_none,
    too_long,
    sum_non_null,
    find_violations,
)

CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)
HOUSEHOLD_COLUMNS = "owner_id owner_name members phone address"
REFERENCE_QUERIES = {}


def reference_query(num_key_columns):
    """Register a reference query under its function name, with the number of leading columns that form its key."""

    def register(func):
        REFERENCE_QUERIES[func.__name__] = (func, num_key_columns)
        return func

    return register


def filter_by_kind(items, *kinds):
    return [item for item in items if item.kind in kinds]


def money(rows, empty=None):
    return sum_non_null((row.sum_money for row in rows), empty)


def count_unpriced(rows):
    return sum(row.sum_money is None for row in rows)


def count_distinct_owners(rows):
    return len({row.owner_id for row in rows} - {None})


def group_by_owner(rows):
    return group_by(
        (row for row in rows if row.owner_id is not None), lambda row: row.owner_id
    )


def index_by_parcel(rows):
    return {(row.kind, row.num): row for row in rows}


def layers(w):
    return [
        *((kind, w.tables[f"{kind}_geom"], "polygons") for kind in KINDS),
        ("road", w.tables["road"], "lines"),
    ]


def fields(w):
    return filter_by_kind(w.shapes.values(), "field")


def borders(shape):
    return {frozenset(edge) for edge in shape.edges}


def build_field_adjacency(w):
    by_border = group_by(
        ((border, shape) for shape in fields(w) for border in borders(shape)),
        lambda pair: pair[0],
    )
    return {
        shape: {other for b in borders(shape) for _, other in by_border[b]} - {shape}
        for shape in fields(w)
    }


def group_shapes_by_owner(w, shapes):
    return group_by(
        (shape for shape in shapes if w.owner(shape).owner_id is not None),
        lambda s: w.owner(s).owner_id,
    )


def find_candidate_road_pairs(w):
    boxes = {
        road: g.bounding_box([p for capsule in road.capsules for p in capsule])
        for road in w.roads
        if road.edges
    }
    sorted_roads = sorted(boxes, key=lambda road: road.gid)
    return [
        (a, b)
        for a, b in combinations(sorted_roads, 2)
        if g.boxes_intersect(boxes[a], boxes[b])
    ]


@reference_query(1)
def registry_load(w):
    for entity in ATTRIBUTE_ENTITIES:
        table, key, limit, rules = ENTITIES[entity]
        max_lengths = {
            key: limit,
            **{name: rule for name, rule in rules.items() if rule is not int},
        }
        inserts = [
            (
                vars(r)[key],
                any(too_long(vars(r)[n], max_lengths[n]) for n in max_lengths),
            )
            for r in w.tables[table]
        ]
        inserts += [
            (c.record_key, find_violations(c))
            for c in w.deliveries
            if (c.entity, c.op) == (entity, "insert")
        ]
        keys = [key[:limit] for key, invalid in inserts if not invalid]
        yield table, len(inserts), len(inserts) - len(keys), len(keys) - len(
            set(keys)
        ), len(set(keys))


@reference_query(2)
def layer_load(w):
    for layer, rows, field in layers(w):
        for row in rows:
            if layer == "road":
                status = "loaded" if (row.width or 0) >= 2 else "no_width"
            elif row.num is None:
                status = "null_num"
            else:
                status = (
                    "loaded"
                    if w.shapes.get((layer, row.num), Row()).gid == row.gid
                    else "superseded"
                )
            yield layer, row.gid, row.num, find_geometry_defect(
                row.geom, field
            ) or status


def get_register_rows(w, kind, floors_column=""):
    columns = f"num type_code {floors_column} price type_name area_money members_price sum_money area {HOUSEHOLD_COLUMNS}"
    return [row.pick(columns) for row in filter_by_kind(w.register, kind)]


@reference_query(1)
def field_compensation(w):
    return get_register_rows(w, "field")


@reference_query(1)
def pond_compensation(w):
    return get_register_rows(w, "pond")


@reference_query(1)
def house_compensation(w):
    return get_register_rows(w, "house", "floors")


@reference_query(2)
def taking_valuations(w):
    return [
        (row.kind, row.num, row.record.owner_id, row.area, row.area_money)
        for row in w.register
    ]


@reference_query(2)
def household_supplements(w):
    rows = (
        row for row in w.register if row.kind == "house" or row.owner_id is not None
    )
    return [
        row.pick("kind num owner_id members area_money members_price") for row in rows
    ]


@reference_query(1)
def owner_totals(w):
    takings = group_by_owner(w.register)
    for owner in w.owners.values():
        by_kind = [
            filter_by_kind(takings[owner.owner_id], kind) or [Row()]
            for kind in ("house", "field", "pond")
        ]
        joined = [
            (house, field, pond)
            for house in by_kind[0]
            for field in by_kind[1]
            for pond in by_kind[2]
        ]
        yield owner.owner_id, owner.owner_name, *map(money, zip(*joined))


@reference_query(1)
def compensation_run(w):
    for kind in KINDS:
        rows = filter_by_kind(w.register, kind)
        yield f"{kind}_all", len(rows), money(rows)
        yield f"{kind}_report", len(rows), money(rows)
        yield f"{kind}_fault", sum(fault[0] == kind for fault in record_faults(w)), None
    yield "totals_report", len(w.owners), sum_non_null(
        amount for row in owner_totals(w) for amount in row[2:]
    )


@reference_query(2)
def compensation_republish(w):
    repriced = w.after([f"{kind}_type" for kind in KINDS]).register_for(w.hits)
    for phase, updated_kinds in (
        ("first", ()),
        ("stopped", ["field"]),
        ("restarted", KINDS),
    ):
        for kind in KINDS:
            rows = filter_by_kind(
                repriced if kind in updated_kinds else w.register, kind
            )
            yield phase, kind, len(rows), len(rows) - count_unpriced(rows), money(rows)


@reference_query(2)
def record_faults(w):
    for key, record in w.records.items():
        matches = (
            w.owner(record).owner_id,
            w.price(record).type_code,
            w.shapes.get(key, Row()).gid,
        )
        if None in matches:
            yield *key, *matches


@reference_query(2)
def land_reports(w):
    columns = f"kind num type_code type_name price area area_money members_price sum_money {HOUSEHOLD_COLUMNS}"
    return [row.pick(columns) for row in filter_by_kind(w.register, "field", "pond")]


@reference_query(1)
def house_report(w):
    columns = f"num type_code type_name price floors area_money members_price sum_money area {HOUSEHOLD_COLUMNS}"
    return [row.pick(columns) for row in filter_by_kind(w.register, "house")]


@reference_query(1)
def road_strips(w):
    for road in (road for road in w.roads if road.edges):
        x0, y0, x1, y1 = g.bounding_box(
            [point for capsule in road.capsules for point in capsule]
        )
        yield road.gid, road.radius, sum(
            math.dist(*edge) for edge in road.edges
        ), g.area(road.strip), x1 - x0, y1 - y0


def sum_area_by_cell(parts, cell_size):
    areas = defaultdict(float)
    for part in parts:
        for cell, corners in g.covering_cells(g.bounding_box(part), cell_size):
            areas[cell] += g.area(g.intersect_parts([part], [corners]))
    return areas


def build_corridor(w):
    return g.union_polygons([capsule for road in w.roads for capsule in road.capsules])


@reference_query(2)
def corridor_tiles(w):
    strip_areas = sum_area_by_cell(
        [part for road in w.roads for part in road.strip], 500
    )
    return [
        (*tile, area, strip_areas[tile])
        for tile, area in sum_area_by_cell(build_corridor(w), 500).items()
        if area >= 1
    ]


@reference_query(0)
def corridor_area(w):
    union_area = g.area(build_corridor(w))
    summed_area = sum_non_null((g.area(road.strip) for road in w.roads), 0.0)
    return [(union_area, summed_area, summed_area - union_area)]


@reference_query(3)
def corridor_hits(w):
    for road in w.roads:
        for shape, capsules in w.map.hits([road]).items():
            yield shape.kind, shape.num, road.gid, g.area(shape.inside(capsules))


def compute_clip_measures(w):
    for shape in filter_by_kind(w.hits, "field", "pond"):
        parts = shape.inside(w.hits[shape])
        yield shape.kind, shape.num, g.area(parts), g.intersection_perimeter(
            shape, w.hits[shape]
        ), len(g.find_connected_pieces(parts))


@reference_query(2)
def shape_measures(w):
    for key, s in w.shapes.items():
        perimeter = sum_non_null((math.dist(*edge) for edge in s.edges), 0.0)
        yield *key, s.gid, len(s.polygons), len(s.rings) - len(
            s.polygons
        ), s.whole_area, perimeter


@reference_query(1)
def building_takings(w):
    units = group_by(w.register, lot)
    for building, shapes in group_by(filter_by_kind(w.hits, "house"), lot).items():
        indirectly_taken = {row.num for row in units[building]} - {
            shape.num for shape in shapes
        }
        floor_area = sum_non_null(
            product_or_none(row.area, row.floors) for row in units[building]
        )
        yield building[1], len(shapes), len(units[building]), len(
            indirectly_taken
        ), floor_area


@reference_query(2)
def road_overlaps(w):
    for a, b in find_candidate_road_pairs(w):
        if (area := g.area(g.intersect_parts(a.strip, b.capsules))) >= 1:
            same_route = a.route is not None and a.route == b.route
            yield a.gid, b.gid, area, area / min(
                g.area(a.strip), g.area(b.strip)
            ), same_route


@reference_query(1)
def road_networks(w):
    regions = {
        road: [g.Region([[[*capsule, capsule[0]]]]) for capsule in road.capsules]
        for road in w.roads
    }

    def roads_intersect(a, b):
        candidates = (
            (p, q)
            for p in regions[a]
            for q in regions[b]
            if g.boxes_intersect(p.box, q.box)
        )
        return any(p.meets(q.rings[0][:-1]) for p, q in candidates)

    for network in g.connected_components(
        w.roads,
        [pair for pair in find_candidate_road_pairs(w) if roads_intersect(*pair)],
    ):
        summary = (
            min(road.gid for road in network),
            len(network),
            len({road.route for road in network} - {None}),
        )
        yield from ((road.gid, *summary) for road in network)


@reference_query(2)
def parcel_remnants(w):
    for shape in filter_by_kind(w.hits, "field", "pond"):
        remnants = [
            g.find_connected_pieces(g.split_by_polygons(piece, w.hits[shape])[1])
            for piece in g.find_connected_pieces(shape.parts)
        ]
        areas = [g.area(piece) for pieces in remnants for piece in pieces]
        extremes = max(areas, default=None), min(areas, default=None)
        is_severed = any(len(pieces) > 1 for pieces in remnants)
        yield shape.kind, shape.num, len(remnants), len(areas), sum(
            areas, 0.0
        ), *extremes, is_severed


@reference_query(1)
def houses_near_roads(w):
    taken_lots = {lot(shape) for shape in w.hits}
    distances = defaultdict(dict)
    for road in w.roads:
        for edge in road.edges:
            for house in filter_by_kind(w.map.near(edge, road.radius + 31), "house"):
                distance = (
                    min(g.edge_distance(segment, edge) for segment in house.steps)
                    - road.radius
                )
                if distance <= 30 and lot(house) not in taken_lots:
                    distances[house.num][road.gid] = min(
                        distance, distances[house.num].get(road.gid, distance)
                    )
    for num, by_road in distances.items():
        min_distance = min(by_road.values())
        yield num, min(
            gid for gid, distance in by_road.items() if distance <= min_distance + 1e-6
        ), min_distance, len(by_road)


@reference_query(3)
def chainage_schedule(w):
    for road in w.roads:
        chainage, intervals_by_shape = 0.0, defaultdict(list)
        for edge in road.edges:
            for shape in w.map.near(edge):
                intervals_by_shape[shape] += [
                    (chainage + a, chainage + b) for a, b in shape.stretches(*edge)
                ]
            chainage += math.dist(*edge)
        for shape, intervals in intervals_by_shape.items():
            if (length := sum(b - a for a, b in intervals)) >= 0.1:
                yield road.gid, shape.kind, shape.num, min(intervals)[0], max(
                    b for _, b in intervals
                ), length


@reference_query(2)
def layer_key_violations(w):
    for layer, rows, field in layers(w):
        for num, group in group_by(rows, lambda row: row.num).items():
            if num is None or len(group) > 1:
                gids, geoms = [row.gid for row in group], [
                    row.geom
                    for row in group
                    if not find_geometry_defect(row.geom, field)
                ]
                num_versions = sum(
                    geom not in geoms[:i] for i, geom in enumerate(geoms)
                )
                rule = "null_key" if num is None else "repeated_key"
                yield layer, num, rule, len(group), min(gids), max(gids), num_versions


@reference_query(4)
def table_violations(w):
    constraints = {f"{kind}_geom": ("gid", {"num": 10}) for kind in KINDS}
    for entity, (table, key, limit, rules) in ENTITIES.items():
        max_lengths = {
            name: rule for name, rule in rules.items() if isinstance(rule, int)
        }
        constraints[table] = (
            "gid" if entity == "road" else key,
            {key: limit, **max_lengths},
        )
    for table, (key, max_lengths) in constraints.items():
        for value, rows in group_by(
            w.tables[table], lambda row: getattr(row, key)
        ).items():
            row_key = None if value is None else str(value)
            if value is None or len(rows) > 1:
                yield table, row_key, key, (
                    "null_key" if value is None else "repeated_key"
                ), None
            texts = ((name, getattr(row, name)) for row in rows for name in max_lengths)
            yield from (
                (table, row_key, n, "too_long", text)
                for n, text in texts
                if too_long(text, max_lengths[n])
            )


@reference_query(2)
def change_violations(w):
    return [
        (c.change_id, name, rule, getattr(c, name))
        for c in w.deliveries
        for name, rule in find_violations(c)
    ]


@reference_query(3)
def register_violations(w):
    for row in w.register:
        for name in ("num", "type_code", "type_name"):
            if too_long(getattr(row, name), 10):
                yield row.kind, row.num, name, "too_long"
        if row.overflows:
            yield row.kind, row.num, "members_price", "int_overflow"
    for building in {
        lot(shape) for shape in filter_by_kind(w.hits, "house")
    } - w.lots.keys():
        yield *building, "building", "no_record"


@reference_query(2)
def self_crossing_shapes(w):
    for key, s in w.shapes.items():
        edge_pairs = combinations([(edge, g.bounding_box(edge)) for edge in s.edges], 2)
        candidates = (
            (p, q)
            for (p, p_box), (q, q_box) in edge_pairs
            if g.boxes_intersect(p_box, q_box) and not {*p} & {*q}
        )
        if crossings := sum(
            g.segments_cross(g.to_fractions(p), g.to_fractions(q))
            for p, q in candidates
        ):
            yield *key, s.gid, crossings, s.whole_area, g.area(s.parts)


@reference_query(2)
def unregistered_shapes(w):
    return [
        (*key, s.gid, s.district, s.whole_area, s in w.hits)
        for key, s in w.shapes.items()
        if key not in w.records
    ]


@reference_query(2)
def unpayable_takings(w):
    for row in (row for row in w.register if row.sum_money is None):
        required_values = {
            "no_record": row.record.num,
            "no_shape": row.area,
            "unknown_type": row.type_code,
            "no_price": row.price,
            "no_floors": row.floors if row.kind == "house" else 1,
            "unknown_owner": row.owner_id,
            "no_members": row.members,
            "overflow": None,
        }
        reason = next(
            reason for reason, value in required_values.items() if value is None
        )
        yield row.kind, row.num, reason, row.record.owner_id, row.record.type_code, row.area, row.area_money


def is_one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (p, q) in enumerate(zip(a, b)) if p != q), min(len(a), len(b)))
    return a[i + 1 :] in (b[i + 1 :], b[i:]) or a[i:] == b[i + 1 :]


@reference_query(2)
def owner_id_suggestions(w):
    for key, record in w.records.items():
        if record.owner_id is not None and record.owner_id not in w.owners:
            normalized = "".join(
                c.upper() if c.isascii() else c for c in record.owner_id.strip(" ")
            )
            candidates = (
                [normalized]
                if normalized in w.owners
                else [
                    known_id
                    for known_id in w.owners
                    if is_one_edit_apart(normalized, known_id)
                ]
            )
            distance = int(normalized not in w.owners) if candidates else None
            yield *key, record.owner_id, distance, len(candidates), min(
                candidates, default=None
            )


@reference_query(1)
def duplicate_households(w):
    owners_by_name = group_by(
        w.owners.values(), lambda owner: (owner.owner_name or "").strip(" ").lower()
    )
    duplicate_pairs = [
        (a.owner_id, b.owner_id)
        for name, owners in owners_by_name.items()
        for a, b in combinations(owners, 2)
        if name
        and (a.phone and a.phone == b.phone or a.address and a.address == b.address)
    ]
    return [
        (owner, min(ids), len(ids))
        for ids in g.connected_components(w.owners, duplicate_pairs)
        if len(ids) > 1
        for owner in ids
    ]


@reference_query(4)
def shape_overlaps(w):
    for key, a in w.shapes.items():
        for b in (b for b in w.map.near(g.rectangle(*a.box)) if key < (b.kind, b.num)):
            if g.area(overlap := a.inside(b.parts)) >= 1:
                yield *key, b.kind, b.num, g.area(overlap), g.area(
                    g.intersect_parts(overlap, w.hits.get(a, []))
                )


@reference_query(1)
def corridor_unmapped_land(w):
    for road in w.roads:
        unmapped = (
            g.split_by_polygons(
                [part], [p for shape in w.map.near(part) for p in shape.parts]
            )[1]
            for part in road.strip
        )
        if (area := sum(map(g.area, unmapped))) >= 1:
            yield road.gid, road.route, g.area(road.strip), area


@reference_query(2)
def resurvey_differences(w):
    capsules = [capsule for road in w.roads for capsule in road.capsules]
    for key, versions in w.map.versions.items():
        if len(versions) > 1:
            old, new = versions[-2:]
            areas = map(
                g.area,
                (old.inside(new.parts), old.inside(capsules), new.inside(capsules)),
            )
            yield *key, old.gid, new.gid, old.whole_area, new.whole_area, *areas


@reference_query(1)
def owner_amounts_due(w):
    takings = group_by_owner(w.register)
    for owner_id, name, *reported in owner_totals(w):
        rows = takings[owner_id]
        by_kind = (
            money(filter_by_kind(rows, kind)) for kind in ("house", "field", "pond")
        )
        overstated = (
            None if money(rows) is None else sum_non_null(reported) - money(rows)
        )
        yield owner_id, name, len(rows), *by_kind, money(rows), overstated


@reference_query(2)
def owner_statements(w):
    for owner_id, rows in group_by_owner(w.register).items():
        rows.sort(key=lambda row: (row.kind, row.num))
        num_pages = math.ceil(len(rows) / 20)
        for page in range(1, num_pages + 1):
            entries = [
                row.pick("kind num area sum_money")
                for row in rows[20 * (page - 1) : 20 * page]
            ]
            yield owner_id, page, num_pages, rows[0].owner_name, rows[
                0
            ].address, entries, money(rows[: 20 * page])


@reference_query(2)
def top_owners_by_district(w):
    for district, rows in group_by(
        (r for r in w.register if r.sum_money is not None), lambda r: r.district
    ).items():
        ranked_groups = sorted(
            group_by_owner(rows).values(),
            key=lambda rows: (-round(money(rows), 2), rows[0].owner_id),
        )
        for rank, rows in enumerate(ranked_groups[:10], 1):
            yield district, rank, rows[0].owner_id, rows[0].owner_name, len(
                rows
            ), money(rows)


@reference_query(1)
def owner_farmland_loss(w):
    for owner_id, owned_fields in group_shapes_by_owner(w, fields(w)).items():
        if affected_fields := [shape for shape in owned_fields if shape in w.hits]:
            total_area, taken_area = sum(
                shape.whole_area for shape in owned_fields
            ), sum(map(w.taken_area, affected_fields))
            ratios = (
                taken_area / divisor if divisor > 0 else None
                for divisor in (total_area, w.owners[owner_id].members or 0)
            )
            yield owner_id, len(owned_fields), len(
                affected_fields
            ), total_area, taken_area, *ratios


@reference_query(1)
def displaced_households(w):
    houses_by_owner = group_by_owner(filter_by_kind(w.records.values(), "house"))
    for owner_id, rows in group_by_owner(filter_by_kind(w.register, "house")).items():
        if len(rows) == len(houses_by_owner[owner_id]):
            floor_area = sum_non_null(
                product_or_none(row.area, row.floors) for row in rows
            )
            owner = rows[0].pick("owner_id owner_name members")
            yield *owner, len(rows), len(set(map(lot, rows))), floor_area, money(rows)


@reference_query(1)
def owner_taken_land(w):
    for owner_id, shapes in group_shapes_by_owner(
        w, filter_by_kind(w.hits, "field", "pond")
    ).items():
        parts = [part for shape in shapes for part in shape.inside(w.hits[shape])]
        union = g.union_polygons(parts)
        yield owner_id, len(shapes), g.area(parts), g.area(union), len(
            g.find_connected_pieces(union)
        )


@reference_query(1)
def contiguous_holdings(w):
    adjacency = build_field_adjacency(w)
    for owner_id, owned_fields in group_shapes_by_owner(w, fields(w)).items():
        edges = [
            (a, b)
            for a in owned_fields
            for b in adjacency[a]
            if w.owner(b).owner_id == owner_id
        ]
        for shapes in g.connected_components(owned_fields, edges):
            areas = sum(shape.whole_area for shape in shapes), sum(
                map(w.taken_area, shapes)
            )
            yield min(shape.num for shape in shapes), owner_id, len(shapes), *areas


@reference_query(1)
def neighbour_notices(w):
    for shape, neighbours in build_field_adjacency(w).items():
        if shape not in w.hits and (affected_neighbours := neighbours & w.hits.keys()):
            shared_borders = borders(shape) & set().union(
                *map(borders, affected_neighbours)
            )
            yield shape.num, w.owner(shape).owner_id, len(affected_neighbours), sum(
                math.dist(*border) for border in shared_borders
            )


@reference_query(1)
def field_access_hops(w):
    adjacency, visited = build_field_adjacency(w), {}
    frontier, hops = {shape: shape.num for shape in filter_by_kind(w.hits, "field")}, 0
    while frontier:
        visited.update(
            {shape: (hops, source_num) for shape, source_num in frontier.items()}
        )
        next_level = {
            other for shape in frontier for other in adjacency[shape]
        } - visited.keys()
        frontier = {
            shape: min(frontier[s] for s in adjacency[shape] if s in frontier)
            for shape in next_level
        }
        hops += 1
    return [(shape.num, *visited.get(shape, (None, None))) for shape in adjacency]


@reference_query(4)
def budget_rollup(w):
    groups = {(0, None, None, None): w.register}
    for depth in (1, 2, 3):
        for key, rows in group_by(
            w.register, lambda row: row.pick("district kind type_code")[:depth]
        ).items():
            groups[depth, *key, *[None] * (3 - depth)] = rows
    for key, rows in groups.items():
        sums = (
            sum_non_null(getattr(row, name) for row in rows)
            for name in ("area", "area_money", "sum_money")
        )
        yield *key, len(rows), count_unpriced(rows), count_distinct_owners(rows), *sums


@reference_query(2)
def audit_sample(w):
    for rows in group_by(w.register, lambda row: (row.kind, row.district)).values():
        rows.sort(
            key=lambda row: hashlib.sha256(f"{row.kind}:{row.num}".encode()).hexdigest()
        )
        sample = rows[: math.ceil(len(rows) / 50)]
        yield from (
            (r.kind, r.num, r.district, len(rows), len(rows) / len(sample), r.sum_money)
            for r in sample
        )


@reference_query(1)
def route_costs(w):
    for route, roads in w.routes.items():
        rows = w.register_with(roads)
        counts = (len(filter_by_kind(rows, kind)) for kind in KINDS)
        yield route, len(roads), *counts, count_distinct_owners(rows), count_unpriced(
            rows
        ), money(rows, 0.0)


@reference_query(1)
def route_cost_shares(w):
    weights, shares = defaultdict(dict), {}
    for route, roads in group_by(w.roads, lambda road: road.route).items():
        shares[route] = dict.fromkeys(KINDS, 0.0)
        for shape, capsules in w.map.hits(roads).items():
            weights[lot(shape)][route] = (
                1 if shape.kind == "house" else g.area(shape.inside(capsules))
            )
    for row in (row for row in w.register if row.sum_money is not None):
        for route, weight in weights[lot(row)].items():
            shares[route][row.kind] += weight and row.sum_money * weight / sum(
                weights[lot(row)].values()
            )
    return [(route, *by_kind.values()) for route, by_kind in shares.items()]


@reference_query(2)
def widening_scenarios(w):
    for widening in (0, 2, 5, 10, 20):
        register = w.register_with([Road(road.row, widening) for road in w.roads])
        for kind in KINDS:
            rows = filter_by_kind(register, kind)
            yield widening, kind, len(rows), count_distinct_owners(rows), sum_non_null(
                (row.area for row in rows), 0.0
            ), money(rows, 0.0)


@reference_query(2)
def route_shift_options(w):
    shifts = {
        "planned": (0, 0),
        "east": (25, 0),
        "west": (-25, 0),
        "north": (0, 25),
        "south": (0, -25),
    }
    for route, roads in w.routes.items():
        options = {
            name: w.register_with([Road(r.row, shift=shift) for r in roads])
            for name, shift in shifts.items()
        }
        for rank, name in enumerate(
            sorted(options, key=lambda name: round(money(options[name], 0.0), 2)), 1
        ):
            rows = options[name]
            land_area = sum_non_null(
                (row.area for row in filter_by_kind(rows, "field", "pond")), 0.0
            )
            yield route, name, land_area, len(
                filter_by_kind(rows, "house")
            ), count_unpriced(rows), money(rows, 0.0), rank


@reference_query(1)
def affordable_widening(w):
    def compute_cost(roads, widening_per_side):
        rows = w.register_with(
            [Road(road.row, 2 * widening_per_side) for road in roads]
        )
        return sum_non_null((max(row.area_money or 0.0, 0.0) for row in rows), 0.0)

    for route, roads in w.routes.items():
        costs = [compute_cost(roads, 0)]
        while (
            len(costs) <= 32
            and (next_cost := compute_cost(roads, len(costs))) <= 1.35 * costs[0]
        ):
            costs.append(next_cost)
        yield route, costs[0], len(costs) - 1, costs[-1]


@reference_query(2)
def land_value_grid(w):
    cells = defaultdict(lambda: dict.fromkeys((*KINDS, "value"), 0.0))
    for shape in w.shapes.values():
        rate = max(
            product_or_none(
                w.price(shape).price,
                w.record(shape).floors if shape.kind == "house" else 1,
            )
            or 0,
            0,
        )
        for cell, area in sum_area_by_cell(shape.parts, 100).items():
            cells[cell][shape.kind] += area
            cells[cell]["value"] += area * rate
    return [
        (*cell, *sums.values())
        for cell, sums in cells.items()
        if sum(sums[kind] for kind in KINDS) >= 1
    ]


def min_path_cost(cell_cost, start, end, margin):
    """Return the minimum total cost of a grid path within the endpoints' bounding box, expanded by `margin`."""
    x0, y0, x1, y1 = g.bounding_box([start, end])
    queue, seen = [(cell_cost(start), start)], {start}
    while queue[0][1] != end:
        path_cost, (x, y) = heapq.heappop(queue)
        for cell in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
            if (
                cell not in seen
                and x0 - margin <= cell[0] <= x1 + margin
                and y0 - margin <= cell[1] <= y1 + margin
            ):
                seen.add(cell)
                heapq.heappush(queue, (path_cost + cell_cost(cell), cell))
    return queue[0][0]


@reference_query(2)
def registry_merge(w):
    merged = w.after(ATTRIBUTE_ENTITIES)
    for entity in ATTRIBUTE_ENTITIES:
        table, key, *_ = ENTITIES[entity]
        for row in merged.tables[table]:
            values = Row(**{**vars(row), key: None})
            columns = "owner_id type_code floors owner_name members phone address price type_name change_id"
            yield entity, getattr(row, key), *values.pick(columns)


def group_changes_by_record(w):
    return group_by(
        (change for change in w.changes if change.entity in KINDS),
        lambda c: (c.entity, c.key),
    )


@reference_query(3)
def ownership_history(w):
    changes = group_changes_by_record(w)
    for key in w.records.keys() | changes.keys():
        states = {
            None: w.records.get(key),
            **{change.changed_at: change.row for change in changes.get(key, ())},
        }
        periods, current = [], None
        for changed_at, row in states.items():
            if current and (row is None or row.owner_id != current.owner_id):
                current.end, current = changed_at, None
            if row and not current:
                periods.append(current := Row(owner_id=row.owner_id, start=changed_at))
        yield from (
            (*key, version, *period.pick("owner_id start end"))
            for version, period in enumerate(periods, 1)
        )


@reference_query(2)
def register_at_cutoff(w):
    columns = (
        "kind num owner_id type_code price area area_money members_price sum_money"
    )
    return [row.pick(columns) for row in w.after(before=CUTOFF).register]


def full_outer_join(old, new):
    old, new = index_by_parcel(old), index_by_parcel(new)
    return [
        (key, old.get(key, Row()), new.get(key, Row()))
        for key in old.keys() | new.keys()
    ]


@reference_query(2)
def register_refresh(w):
    compare_columns = f"num type_code price type_name floors {HOUSEHOLD_COLUMNS}"
    for key, old, new in full_outer_join(
        w.register, w.after(ATTRIBUTE_ENTITIES).register_for(w.hits)
    ):
        if old.pick(compare_columns) != new.pick(compare_columns):
            action = (
                "insert"
                if old.num is None
                else "delete" if new.num is None else "update"
            )
            yield *key, action, old.owner_id, new.owner_id, old.sum_money, new.sum_money


@reference_query(2)
def road_revision_delta(w):
    for key, old, new in full_outer_join(w.register, w.after(["road"]).register):
        effect = (
            "added" if old.num is None else "released" if new.num is None else "resized"
        )
        if effect != "resized" or abs((old.area or 0) - (new.area or 0)) >= 0.01:
            yield *key, effect, old.area, new.area, old.area_money, new.area_money


@reference_query(1)
def owner_adjustments(w):
    cutoff_takings = group_by_owner(w.after(before=CUTOFF).register)
    current_takings = group_by_owner(w.after().register)
    for owner_id in cutoff_takings.keys() | current_takings.keys():
        before = money(cutoff_takings[owner_id], 0.0)
        after = money(current_takings[owner_id], 0.0)
        if abs(after - before) >= 0.01:
            yield owner_id, before, after, after - before, (
                "top_up" if after > before else "reclaim"
            )


@reference_query(2)
def stream_registry_state(w):
    by_key = group_by(w.changes, lambda change: (change.entity, change.key))
    return [
        (*key, *changes[-1].pick("change_id changed_at op"), len(changes))
        for key, changes in by_key.items()
    ]


@reference_query(2)
def stream_change_activity(w):
    for key, changes in group_by(
        w.changes, lambda change: (change.changed_at.date(), change.entity)
    ).items():
        op_counts = Counter(change.op for change in changes)
        num_late = sum(
            change.received_at - change.changed_at > timedelta(days=1)
            for change in changes
        )
        yield *key, op_counts["insert"], op_counts["update"], op_counts[
            "delete"
        ], num_late


@reference_query(3)
def stream_change_bursts(w):
    for key, changes in group_changes_by_record(w).items():
        sessions = []
        for change in changes:
            if not sessions or change.changed_at - sessions[-1][
                -1
            ].changed_at > timedelta(days=1):
                sessions.append([])
            sessions[-1].append(change)
        for burst in (session for session in sessions if len(session) >= 3):
            yield *key, burst[0].changed_at, burst[-1].changed_at, len(
                burst
            ), count_distinct_owners(c.row for c in burst if c.row)


@reference_query(2)
def stream_open_faults(w):
    return [
        (kind, num, *(m is None for m in matches))
        for kind, num, *matches in record_faults(w.after(ATTRIBUTE_ENTITIES))
    ]


@reference_query(1)
def stream_owner_balances(w):
    takings = group_by_owner(w.after(ATTRIBUTE_ENTITIES).register_for(w.hits))
    return [
        (owner_id, len(rows), count_unpriced(rows), money(rows))
        for owner_id, rows in takings.items()
    ]


@reference_query(1)
def stream_field_takings(w):
    for row in filter_by_kind(w.register, "field"):
        yield row.num, w.shapes["field", row.num].gid, *row.pick(
            "owner_id area area_money sum_money"
        )


@reference_query(2)
def stream_road_takings(w):
    section_counts = Counter(
        lot_key for road in w.roads for lot_key in set(map(lot, w.map.hits([road])))
    )
    return [
        (row.kind, row.num, row.area, section_counts[lot(row)]) for row in w.register
    ]
