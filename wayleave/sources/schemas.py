"""Explicit schemas for all input tables. Schemas are never inferred from files."""

from dataclasses import dataclass

LAND_KINDS = ("field", "pond")
KINDS = (*LAND_KINDS, "house")

MULTIPOLYGON_DDL = (
    "struct<srid:int,polygons:array<array<array<struct<x:double,y:double>>>>>"
)
MULTILINESTRING_DDL = "struct<srid:int,lines:array<array<struct<x:double,y:double>>>>"


@dataclass(frozen=True)
class Field:
    """A column definition; `limit` is the maximum string length in code points."""

    name: str
    sql_type: str = "string"
    limit: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition whose first field is the key; `entity` identifies the table in the change feed."""

    name: str
    entity: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> Field:
        return self.fields[0]

    @property
    def values(self) -> tuple[Field, ...]:
        return self.fields[1:]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)


_NUM_FIELD = Field("num", limit=10)
_OWNER_ID_FIELD = Field("owner_id", limit=20)
_TYPE_CODE_FIELD = Field("type_code", limit=20)

OWNERS = TableSpec(
    "owners",
    "owner",
    (
        Field("owner_id", limit=18),
        Field("owner_name", limit=10),
        Field("members", "int"),
        Field("phone", limit=11),
        Field("address", limit=30),
    ),
)
RECORD_TABLES = {
    "field": TableSpec(
        "field_records", "field", (_NUM_FIELD, _OWNER_ID_FIELD, _TYPE_CODE_FIELD)
    ),
    "pond": TableSpec(
        "pond_records", "pond", (_NUM_FIELD, _OWNER_ID_FIELD, _TYPE_CODE_FIELD)
    ),
    "house": TableSpec(
        "house_records",
        "house",
        (_NUM_FIELD, _OWNER_ID_FIELD, Field("floors", "int"), _TYPE_CODE_FIELD),
    ),
}
PRICE_TABLES = {
    kind: TableSpec(
        f"{kind}_type",
        f"{kind}_type",
        (_TYPE_CODE_FIELD, Field("price", "int"), Field("type_name", limit=20)),
    )
    for kind in KINDS
}
ATTRIBUTE_TABLES = (OWNERS, *RECORD_TABLES.values(), *PRICE_TABLES.values())

# The change feed keys the road plan by section number, which may not be unique in the layer.
ROAD_SECTIONS = TableSpec(
    "road",
    "road",
    (
        _NUM_FIELD,
        Field("route"),
        Field("width", "int"),
        Field("geom", MULTILINESTRING_DDL),
    ),
)
CHANGEABLE_TABLES = (*ATTRIBUTE_TABLES, ROAD_SECTIONS)

SCHEMAS = {
    **{table.name: table.ddl for table in ATTRIBUTE_TABLES},
    **{
        f"{kind}_geom": f"gid bigint, num string, district string, geom {MULTIPOLYGON_DDL}"
        for kind in KINDS
    },
    "road": f"gid bigint, {ROAD_SECTIONS.ddl}",
    "registry_changes": (
        "change_id bigint, changed_at timestamp, received_at timestamp, entity string, op string, "
        "record_key string, owner_id string, type_code string, floors string, owner_name string, "
        "members string, phone string, address string, price string, type_name string, "
        f"route string, width string, geom {MULTILINESTRING_DDL}"
    ),
}

# Optional tables used by some analyses. They are not part of the registry, and no job requires them.
EVIDENCE_SCHEMAS = {
    "field_tracings": SCHEMAS["field_geom"],
    "claim_changes": SCHEMAS["registry_changes"],
    "claim_audits": "audit_id bigint, kind string, num string, inflated boolean",
}

# The unique, non-null key column of each table except the change feed.
PRIMARY_KEYS = {
    **{table.name: table.key.name for table in ATTRIBUTE_TABLES},
    **{f"{kind}_geom": "gid" for kind in KINDS},
    "road": "gid",
}
# The fields with a length limit in each of those tables.
LENGTH_LIMITED_FIELDS = {
    **dict.fromkeys(PRIMARY_KEYS, (_NUM_FIELD,)),
    **{
        table.name: tuple(field for field in table.fields if field.limit)
        for table in ATTRIBUTE_TABLES
    },
}
