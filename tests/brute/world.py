"""In-memory reference model of the input tables, with the business rules shared by all queries."""

import math
import re
from collections import defaultdict
from functools import cached_property
from itertools import pairwise
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute import geometry as g

KINDS = ("field", "pond", "house")
RECORD_COLUMNS = {"owner_id": 20, "type_code": 20}
# Entity -> (table, key column, maximum key length, maximum length or type of each value column).
ENTITIES = {
    "owner": (
        "owners",
        "owner_id",
        18,
        {"owner_name": 10, "members": int, "phone": 11, "address": 30},
    ),
    "field": ("field_records", "num", 10, RECORD_COLUMNS),
    "pond": ("pond_records", "num", 10, RECORD_COLUMNS),
    "house": ("house_records", "num", 10, {**RECORD_COLUMNS, "floors": int}),
    **{
        f"{kind}_type": (
            f"{kind}_type",
            "type_code",
            20,
            {"price": int, "type_name": 20},
        )
        for kind in KINDS
    },
    "road": ("road", "num", 10, {"route": None, "width": int, "geom": None}),
}
ATTRIBUTE_ENTITIES = [entity for entity in ENTITIES if entity != "road"]
TABLES = [
    *(table for table, *_ in ENTITIES.values()),
    *(f"{kind}_geom" for kind in KINDS),
    "registry_changes",
]


class Row(SimpleNamespace):
    """A table row that returns None for missing columns."""

    def __getattr__(self, name):
        if name.startswith("__"):
            raise AttributeError(name)

    def pick(self, columns):
        return tuple(getattr(self, name) for name in columns.split())


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def sum_non_null(values, default=None):
    values = [value for value in values if value is not None]
    return math.fsum(values) if values else default


def product_or_none(*factors):
    return None if None in factors else math.prod(factors)


def lot(item):
    return item.kind, item.num[:6] if item.kind == "house" else item.num


def find_geometry_defect(geom, field):
    if geom is None:
        return "null_geom"
    if geom["srid"] != 32618:
        return "wrong_srid"
    paths = geom[field]
    if field == "polygons" and paths and all(paths):
        paths = [ring for polygon in paths for ring in polygon]
    if not paths or not all(paths):
        return "empty"
    if any(
        p is None or p[axis] is None or not math.isfinite(p[axis])
        for path in paths
        for p in path
        for axis in "xy"
    ):
        return "bad_point"
    if min(map(len, paths)) < (4 if field == "polygons" else 2):
        return "too_few_points"
    return (
        "open_ring"
        if field == "polygons" and any(ring[0] != ring[-1] for ring in paths)
        else None
    )


def too_long(text, max_length):
    return text is not None and len(text.rstrip(" ")) > max_length


def find_violations(change):
    """Return a (column, rule) pair for each validation rule that the change violates."""
    violations = [
        (name, "missing")
        for name in ("entity", "op", "changed_at", "record_key")
        if vars(change)[name] is None
    ]
    if change.entity not in (None, *ENTITIES):
        violations.append(("entity", "unknown"))
    if change.op not in (None, "insert", "update", "delete"):
        violations.append(("op", "unknown"))
    if change.entity not in ENTITIES:
        return violations
    _, _, max_key_length, rules = ENTITIES[change.entity]
    if too_long(change.record_key, max_key_length):
        violations.append(("record_key", "too_long"))
    for name, rule in rules.items():
        text = getattr(change, name)
        if text is None or rule is None or change.op not in ("insert", "update"):
            continue
        if rule is int and not (
            re.fullmatch("-?[0-9]+", text) and -(2**31) <= float(text) < 2**31
        ):
            violations.append((name, "not_int"))
        if rule is not int and too_long(text, rule):
            violations.append((name, "too_long"))
    return violations


class Shape(g.Region):
    def __init__(self, kind, row):
        super().__init__(g.Region.of(row.geom).polygons)
        self.kind = kind
        self.gid = row.gid
        self.num = row.num
        self.district = row.district


class Road:
    def __init__(self, row, extra_width=0, shift=(0, 0)):
        self.row = row
        self.gid = row.gid
        self.route = row.route
        self.radius = (row.width + extra_width) // 2
        self.lines = [
            [(p["x"] + shift[0], p["y"] + shift[1]) for p in line]
            for line in row.geom["lines"]
        ]
        self.edges = [
            (a, b) for line in self.lines for a, b in pairwise(line) if a != b
        ]
        self.capsules = [g.buffer_segment(a, b, self.radius) for a, b in self.edges]

    @cached_property
    def strip(self):
        return g.union_polygons(self.capsules)


class ParcelMap:
    """The valid geometries of the field, pond and house layers, with a grid index."""

    def __init__(self, tables):
        rows = (
            (kind, row)
            for kind in KINDS
            for row in sorted(tables[f"{kind}_geom"], key=lambda row: row.gid)
        )
        valid_shapes = [
            Shape(kind, row)
            for kind, row in rows
            if row.num is not None and not find_geometry_defect(row.geom, "polygons")
        ]
        self.versions = group_by(valid_shapes, lambda shape: (shape.kind, shape.num))
        self.shapes = {key: versions[-1] for key, versions in self.versions.items()}
        self.by_square = defaultdict(list)
        for shape in self.shapes.values():
            for cell, _ in g.covering_cells(shape.box, 100):
                self.by_square[cell].append(shape)

    def near(self, points, margin=1e-6):
        x0, y0, x1, y1 = box = g.bounding_box(points)
        cells = g.covering_cells(
            (x0 - margin, y0 - margin, x1 + margin, y1 + margin), 100
        )
        return {
            s
            for cell, _ in cells
            for s in self.by_square.get(cell, ())
            if g.boxes_intersect(s.box, box, margin)
        }

    def hits(self, roads):
        """Map each current shape that intersects the roads to the segment buffers that intersect it."""
        buffers_by_shape = defaultdict(list)
        for buffer in (buffer for road in roads for buffer in road.capsules):
            for shape in self.near(buffer):
                if shape.meets(buffer):
                    buffers_by_shape[shape].append(buffer)
        return dict(buffers_by_shape)


class ReferenceRegistry:
    def __init__(self, tables, parcel_map=None):
        self.tables = tables
        self.map = parcel_map or ParcelMap(tables)
        self.shapes = self.map.shapes
        self.owners = {row.owner_id: row for row in tables["owners"]}
        self.prices = {
            (kind, row.type_code): row
            for kind in KINDS
            for row in tables[f"{kind}_type"]
        }
        self.records = {
            (k, row.num): Row(kind=k, **vars(row))
            for k in KINDS
            for row in tables[f"{k}_records"]
        }
        self.lots = group_by(self.records.values(), lot)
        self.roads = [
            Road(row)
            for row in tables["road"]
            if (row.width or 0) >= 2 and not find_geometry_defect(row.geom, "lines")
        ]

    @classmethod
    def read(cls, folder):
        return cls(
            {
                t: [
                    Row(**row)
                    for row in pq.read_table(f"{folder}/{t}.parquet").to_pylist()
                ]
                for t in TABLES
            }
        )

    @cached_property
    def hits(self):
        return self.map.hits(self.roads)

    @cached_property
    def register(self):
        return self.register_for(self.hits)

    @cached_property
    def routes(self):
        return group_by(
            (road for road in self.roads if road.route is not None),
            lambda road: road.route,
        )

    @cached_property
    def deliveries(self):
        return list(
            {
                change.change_id: change for change in self.tables["registry_changes"]
            }.values()
        )

    @cached_property
    def changes(self):
        """The valid changes in the order they are applied, each with its `key` and new `row`."""
        valid_changes = []
        for change in (
            change for change in self.deliveries if not find_violations(change)
        ):
            _, key_column, max_key_length, rules = ENTITIES[change.entity]
            values = {
                name: getattr(change, name)
                for name in rules
                if getattr(change, name) is not None
            }
            values = {
                n: int(v) if rules[n] is int else v[: rules[n]] if rules[n] else v
                for n, v in values.items()
            }
            key = change.record_key[:max_key_length]
            row = (
                None
                if change.op == "delete"
                else Row(**{key_column: key}, **values, change_id=change.change_id)
            )
            valid_changes.append(Row(**vars(change), key=key, row=row))
        return sorted(
            valid_changes, key=lambda change: (change.changed_at, change.change_id)
        )

    def after(self, entities=ENTITIES, before=None):
        tables = dict(self.tables)
        for entity in entities:
            table, key_column, *_ = ENTITIES[entity]
            latest = {
                c.key: c.row
                for c in self.changes
                if c.entity == entity and (not before or c.changed_at < before)
            }
            tables[table] = [
                row for row in tables[table] if getattr(row, key_column) not in latest
            ]
            tables[table] += [row for row in latest.values() if row]
        return ReferenceRegistry(tables, self.map)

    def record(self, item):
        return self.records.get((item.kind, item.num), Row())

    def owner(self, item):
        return self.owners.get(self.record(item).owner_id, Row())

    def price(self, item):
        return self.prices.get((item.kind, self.record(item).type_code), Row())

    def taken_area(self, shape):
        return g.area(shape.inside(self.hits[shape])) if shape in self.hits else 0.0

    def register_with(self, roads):
        return self.register_for(self.map.hits(roads))

    def register_for(self, hits):
        rows = [
            self._valued(s, g.area(s.inside(buffers)))
            for s, buffers in hits.items()
            if s.kind != "house"
        ]
        for building in {lot(shape) for shape in hits if shape.kind == "house"}:
            for record in self.lots.get(building, ()):
                rows.append(
                    self._valued(
                        record, self.shapes.get(("house", record.num), Row()).whole_area
                    )
                )
        return rows

    def _valued(self, item, area):
        record = self.record(item)
        price = self.price(item)
        owner = self.owner(item)
        base_amount = product_or_none(
            area, record.floors if item.kind == "house" else 1, price.price
        )
        raw_supplement = product_or_none(owner.members, base_amount, 0.01)
        # Round twice so that floating-point error from clipping cannot break a tie at exactly .5.
        supplement = None if raw_supplement is None else round(round(raw_supplement, 7))
        overflows = supplement is not None and not -(2**31) <= supplement < 2**31
        supplement = None if overflows else supplement
        return Row(
            **{**vars(price), **vars(owner)},
            kind=item.kind,
            num=item.num,
            record=record,
            floors=record.floors,
            district=self.shapes.get((item.kind, item.num), Row()).district,
            area=area,
            area_money=base_amount,
            members_price=supplement,
            overflows=overflows,
            sum_money=None if supplement is None else base_amount + supplement,
        )
