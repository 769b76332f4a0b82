"""A hand-built dataset of edge cases near the map origin, and helpers to write input tables.

All names, identity numbers, phones and addresses are made up for the tests, as is every corrupted value.
"""

import math
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute.world import TABLES

FIRST_ID = 10_000_000


def make_points(path):
    return None if path is None else [p and {"x": p[0], "y": p[1]} for p in path]


def ring(*vertices):
    return [*vertices, vertices[0]]


def box(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))


def make_multipolygon(*polygons, srid=32618):
    return {
        "srid": srid,
        "polygons": [
            rings and [make_points(path) for path in rings] for rings in polygons
        ],
    }


def make_rectangular_plot(x0, y0, x1, y1):
    return make_multipolygon([box(x0, y0, x1, y1)])


def make_centre_line(*lines, srid=32618):
    return {"srid": srid, "lines": [make_points(line) for line in lines]}


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def rows_with_gids(columns, *values):
    return [
        {"gid": gid, **row} for gid, row in zip(count(FIRST_ID), rows(columns, *values))
    ]


def utc_timestamp(month, day, hour=0):
    return datetime(2025, month, day, hour, tzinfo=UTC)


def make_change(changed_at, entity, op, key, late=timedelta(0), **values):
    received_at = (changed_at or utc_timestamp(1, 1)) + late
    return dict(
        changed_at=changed_at,
        received_at=received_at,
        entity=entity,
        op=op,
        record_key=key,
        **values,
    )


def write_tables(
    folder: Path, tables: dict, template_dir: Path, include_template_rows: bool = False
) -> str:
    """Write rows as input tables using the schemas in `template_dir`, optionally including that folder's rows."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        template = pq.read_table(template_dir / f"{name}.parquet")
        table = pa.Table.from_pylist(tables.get(name, []), template.schema)
        pq.write_table(
            pa.concat_tables([template, table]) if include_template_rows else table,
            folder / f"{name}.parquet",
        )
    return str(folder)


OWNERS = rows(
    "owner_id owner_name members phone address",
    ("000000000000000001", "Ann", 1, "00123", ' 1 "Mill" Lane, \\'),
    ("00000000000000002X", " ann ", 3, "00123", "two\r\nlines\rand\nmore "),
    ("V3", "ANN", None, "", "two\r\nlines\rand\nmore "),
    ("V4", "", 2147483647, None, ""),
    ("V5", "", 0, None, ""),
    ("V6", "Émile𠮟", -1, "#0", None),
    ("V7", "émile𠮟  ", 4, "#0", '""'),
    ("V8", None, 2, "null", "\\N"),
    ("V9", "a name far too long", 2, "1", "\ttab,"),
    ("", "Empty", 2, "2", "x"),
)
PRICES = rows(
    "type_code price type_name",
    ("V", 1, 'a,"b"'),
    ("V10", 10, ""),
    ("V-NEGATIVE-PRICE", -3, "beyond the register"),
    ("VNULL", None, None),
    ("VPADDED      ", 7, "padded       "),
)
ROADS = rows_with_gids(
    "num route width geom",
    ("VR1", "VA", 11, make_centre_line([(-300, 0), (100, 0), (100, 0), (600, 0)])),
    ("VR1", "VA", 11, make_centre_line([(600, 0), (100, 0), (-300, 0)])),
    ("VR2", "VB", 8, make_centre_line([(250, -100), (250, 300)])),
    ("VR3", None, 10, make_centre_line([(400, 10), (480, 10)])),
    ("VR4", "VC", 6, make_centre_line(box(700, 200, 800, 300))),
    (
        None,
        "VC",
        4,
        make_centre_line([(-200, 400), (-190, 405)], [(-130, 470), (-120, 470)]),
    ),
    ("VR5", "VD", 2, make_centre_line([(900, 900), (900, 900)])),
    ("VR6", "VE", 7, make_centre_line([(-2500, -2300), (-300, -700), (-310, -650)])),
    ("VR7", "va", 10, make_centre_line([(1000, 745), (1100, 745)])),
    ("VR8", "VF", 10, make_centre_line([(1020, 755), (1080, 755)])),
    ("VR9", "VG", 1, make_centre_line([(0, 50), (90, 50)])),
    ("VR9", "VG", None, make_centre_line([(0, 50), (90, 50)])),
    ("", "VG", -8, make_centre_line([(0, 50), (90, 50)])),
    ("", "VG", 8, make_centre_line([(0, 50), (90, 50)], srid=4326)),
    (None, "VG", 8, make_centre_line([(0, 50)])),
    ("VR10", "VG", 8, make_centre_line([(0, 50), (math.inf, 50)])),
    ("VR11", "VG", 8, make_centre_line([(0, 50), (90, 50)], None)),
    ("VR12", "VG", 8, make_centre_line()),
    ("VR13", "VG", 8, None),
)
FIELD_SHAPES = rows_with_gids(
    "num district geom",
    ("half-down", "V", make_rectangular_plot(-290, -20, -265, 20)),
    ("half-up", "V", make_rectangular_plot(-265, -20, -230, 20)),
    ("behind", "V", make_rectangular_plot(-265, 20, -230, 60)),
    ("copy-1", None, make_rectangular_plot(-265, 20, -230, 60)),
    ("copy-2", None, make_multipolygon([box(-265, 20, -230, 60)[::-1]])),
    ("copy-3", None, make_rectangular_plot(-265, -20, -230, 20)),
    ("fan-1", "V", make_multipolygon([ring((-265, 20), (-250, -15), (-230, 20))])),
    ("fan-2", "V", make_multipolygon([ring((-265, 20), (-250, 45), (-230, 20))])),
    ("far behind", "V", make_rectangular_plot(-265, 60, -230, 90)),
    ("corner", "V", make_rectangular_plot(-230, 90, -200, 120)),
    ("touch", "V", make_rectangular_plot(-200, 5, -180, 25)),
    ("tip", "V", make_multipolygon([ring((-170, 5), (-160, 30), (-175, 30))])),
    ("near miss", "V", make_rectangular_plot(-150, 5.001, -140, 25)),
    ("holed", "V", make_multipolygon([box(-120, -30, -80, 30), box(-110, -2, -90, 2)])),
    (
        "bow tie",
        "",
        make_multipolygon([ring((-60, -10), (-40, 10), (-40, -10), (-60, 10))]),
    ),
    (
        "hourglass",
        "",
        make_multipolygon([ring((-30, -10), (-10, 10), (-30, 10), (-10, -10))]),
    ),
    (
        "spike",
        "V",
        make_multipolygon(
            [ring((0, 20), (10, 20), (10, -20), (10, 20), (20, 20), (20, 40), (0, 40))]
        ),
    ),
    ("dot", "V", make_multipolygon([[(30, 1)] * 4])),
    ("", "V", make_multipolygon([box(40, -8, 50, 8)], [box(60, 2, 70, 30)])),
    ("#number too long", "V", make_rectangular_plot(80, -5.5, 110, 5.02)),
    ("junction", "V", make_rectangular_plot(230, -30, 270, 30)),
    ("moved off", "V", make_rectangular_plot(120, -10, 140, 10)),
    ("moved off", "V", make_rectangular_plot(120, 8, 140, 28)),
    ("kept", "V", make_rectangular_plot(150, 30, 170, 50)),
    ("kept", "V", make_rectangular_plot(150, -10, 170, 10)),
    ("kept", "V", make_rectangular_plot(150, -10, 170, 10)),
    ("kept", "V", make_multipolygon([box(150, 30, 170, 50)[:-1]])),
    ("estate", "W", make_rectangular_plot(650, 150, 1300, 800)),
    (
        "ringed",
        "W",
        make_multipolygon([box(-260, 340, -100, 490), box(-220, 380, -170, 420)]),
    ),
    (
        "needle",
        "W",
        make_multipolygon([ring((-2600, -2000), (400, -900), (-2600, -1990))]),
    ),
    ("snap-1", "W", make_rectangular_plot(500, 500, 520, 520)),
    ("snap-2", "W", make_rectangular_plot(520.02, 500, 540, 520.01)),
    (None, "V", make_rectangular_plot(180, -10, 190, 10)),
    ("no geom", "V", None),
    ("no srid", "V", make_multipolygon([box(180, -10, 190, 10)], srid=None)),
    ("no rings", "V", make_multipolygon([])),
    ("null ring", "V", make_multipolygon([box(580, 500, 590, 510), None])),
    ("null part", "V", make_multipolygon([box(580, 520, 590, 530)], None)),
    (
        "nan",
        "V",
        make_multipolygon([ring((560, 500), (570, 500), (math.nan, 505), (570, 510))]),
    ),
    (
        "null point",
        "V",
        make_multipolygon(
            [ring((560, 520), (570, 520), None, (570, None), (570, 530))]
        ),
    ),
    ("line", "V", make_multipolygon([ring((180, -10), (190, 10))])),
    ("open", "V", make_multipolygon([box(600, 500, 610, 510)[:-1]])),
)
FIELD_RECORDS = rows(
    "num owner_id type_code",
    ("half-down", "000000000000000001", "V"),
    ("half-up", "000000000000000001", "V"),
    ("behind", "000000000000000001", "V"),
    ("far behind", "000000000000000001", "V10"),
    ("copy-1", "V7", "V"),
    ("touch", "V5", "V10"),
    ("tip", "V4", "V10"),
    ("holed", "00000000000000002X", "V-NEGATIVE-PRICE"),
    ("bow tie", "V4", "V10"),
    ("hourglass", "V3", "VPADDED      "),
    ("spike", " 00000000000000002x ", "v"),
    ("", "", "V10"),
    ("junction", "V6", "VNULL"),
    ("moved off", "V", None),
    ("kept", "V8", "V10"),
    ("estate", "V9", "V10"),
    ("ringed", "V77", "V"),
    ("needle", "V7", "V"),
    ("unmapped", None, "V"),
)
POND_SHAPES = rows_with_gids(
    "num district geom",
    ("holed", "V", make_rectangular_plot(-110, -2, -90, 2)),
    ("on top", "V", make_rectangular_plot(-280, -10, -240, 3)),
    ("in loop", None, make_rectangular_plot(730, 230, 770, 270)),
)
POND_RECORDS = rows(
    "num owner_id type_code",
    ("holed", "00000000000000002X", "V10"),
    ("on top", "000000000000000001", "V10"),
    ("in loop", "4V", "V"),
)
HOUSE_SHAPES = rows_with_gids(
    "num district geom",
    ("VHOUSE1", "V", make_rectangular_plot(300, 3, 310, 13)),
    ("VHOUSE2", None, make_rectangular_plot(300, 14, 310, 24)),
    ("vhouse3", "V", make_rectangular_plot(320, 14, 330, 24)),
    ("V1", "V", make_rectangular_plot(340, -15, 350, -5)),
    ("V12", "V", make_rectangular_plot(340, -45, 350, -35)),
    ("VNOREC1", "V", make_rectangular_plot(360, -3, 364, 3)),
    ("VSTRAY1", "V", make_rectangular_plot(370, -3, 374, 3)),
    ("VFAR", "V", make_rectangular_plot(380, -45.001, 390, -35.001)),
)
HOUSE_RECORDS = rows(
    "num owner_id floors type_code",
    ("VHOUSE1", "000000000000000001", 2, "V10"),
    ("VHOUSE2", "000000000000000001", -1, "V"),
    ("VHOUSE4", "V7", 1, "V10"),
    ("vhouse3", "V7", 1, "V10"),
    ("V1", "V8", None, "V10"),
    ("V12", "V9", -2, "V-NEGATIVE-PRICE"),
    ("VSTRAY2", "V6", 0, "V10"),
    *((f"VHOUSE{unit}", "V5", 1, "V") for unit in range(10, 55)),
)
_DAY = timedelta(days=1)
_CHANGES = [
    make_change(
        utc_timestamp(2, 1),
        "field",
        "update",
        "half-up",
        owner_id="V7",
        type_code="V10",
    ),
    make_change(
        utc_timestamp(2, 2),
        "field",
        "update",
        "half-up",
        owner_id="V7" + " " * 30,
        type_code="V10",
    ),
    make_change(
        utc_timestamp(2, 4), "field", "delete", "half-up", owner_id="V1", floors="x"
    ),
    make_change(
        utc_timestamp(2, 5),
        "field",
        "insert",
        "half-up",
        late=_DAY,
        owner_id="V7",
        type_code="V10",
        floors="x",
    ),
    make_change(
        utc_timestamp(2, 3),
        "field",
        "update",
        "half-up",
        late=300 * _DAY,
        owner_id=None,
    ),
    make_change(
        utc_timestamp(3, 1), "field", "update", "far behind    ", owner_id="V8"
    ),
    make_change(
        utc_timestamp(3, 1),
        "field",
        "update",
        "far behind",
        owner_id="000000000000000001",
    ),
    make_change(utc_timestamp(3, 9), "pond", "delete", "holed"),
    make_change(
        utc_timestamp(3, 8),
        "pond",
        "update",
        "holed",
        late=250 * _DAY,
        owner_id="V8",
        type_code="V",
    ),
    make_change(utc_timestamp(3, 9), "pond", "delete", "never was"),
    make_change(
        utc_timestamp(4, 1),
        "house",
        "insert",
        "VNOREC1",
        owner_id="VNEW",
        floors="007",
        type_code="V10",
    ),
    make_change(
        utc_timestamp(4, 2),
        "house",
        "insert",
        "VNOREC1",
        owner_id="VNEW",
        floors="-0",
        type_code="V10",
    ),
    make_change(
        utc_timestamp(6, 30, 23),
        "house",
        "update",
        "VHOUSE1",
        owner_id="V7",
        floors="9",
        type_code="V10",
    ),
    make_change(utc_timestamp(7, 1), "house", "delete", "VHOUSE2"),
    make_change(
        utc_timestamp(11, 1),
        "owner",
        "insert",
        "VNEW",
        owner_name="New",
        members="-2147483648",
    ),
    make_change(utc_timestamp(8, 1), "owner", "delete", "V9"),
    make_change(
        utc_timestamp(5, 1),
        "field_type",
        "update",
        "V10",
        price="12",
        type_name="dearer",
    ),
    make_change(utc_timestamp(9, 1), "pond_type", "delete", "V10"),
    make_change(utc_timestamp(9, 1), "house_type", "update", "V", price=None),
    make_change(
        utc_timestamp(5, 1),
        "road",
        "update",
        "VR1",
        route="VA",
        width="14",
        geom=make_centre_line([(-300, 0), (600, 0)]),
    ),
    make_change(utc_timestamp(10, 1), "road", "delete", "VR4"),
    make_change(utc_timestamp(10, 1), "road", "update", "VR2", width="8", geom=None),
    make_change(
        utc_timestamp(10, 1),
        "road",
        "insert",
        "VR20",
        width="6",
        geom=make_centre_line([(490, 510), (550, 510)]),
    ),
    *(
        make_change(utc_timestamp(1, 5), "owner", "update", "V7", members=n)
        for n in ("", " 4", "4\n", "+4", "2147483648", "٤")
    ),
    make_change(
        utc_timestamp(1, 5),
        "owner",
        "insert",
        "V" * 19,
        owner_name="𠮟" * 11,
        phone="𠮟" * 11,
    ),
    make_change(utc_timestamp(1, 5), "owner", "upsert", "V" * 19, members="x"),
    make_change(utc_timestamp(1, 5), "Field", "delete", "x" * 50),
    make_change(None, None, None, None),
]
CHANGES = [
    {"change_id": change_id, **row} for change_id, row in zip(count(FIRST_ID), _CHANGES)
]

VILLAGE = {
    "owners": OWNERS,
    **{f"{kind}_type": PRICES for kind in ("field", "pond", "house")},
    "field_records": FIELD_RECORDS,
    "pond_records": POND_RECORDS,
    "house_records": HOUSE_RECORDS,
    "field_geom": FIELD_SHAPES,
    "pond_geom": POND_SHAPES,
    "house_geom": HOUSE_SHAPES,
    "road": ROADS,
    "registry_changes": CHANGES + CHANGES[::3],
}
