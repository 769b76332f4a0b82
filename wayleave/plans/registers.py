"""Build the compensation registers: takings with their valuations and owners.

Fields and ponds are compensated for the area inside the corridor. Houses are taken per building: if
the corridor intersects any unit, every recorded unit is taken, with its full footprint and all floors.
Rows with no matching record, price or owner stay in the register with nulls in those columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from wayleave.functions.geometry import whole_area
from wayleave.functions.money import area_money, members_price
from wayleave.functions.text import building_key
from wayleave.operators.frames import skew_join, union_by_name
from wayleave.operators.sieve import Sieve
from wayleave.plans.corridor import find_shape_hits
from wayleave.plans.layers import (
    PARCEL_KEY,
    current_gids,
    current_shapes,
    with_outlines,
)
from wayleave.sources.registry import Registry

_VALUATION_COLUMNS = [
    "price",
    "type_name",
    "area_money",
    "members_price",
    "sum_money",
    "area",
]
_HOUSEHOLD_COLUMNS = ["owner_id", "owner_name", "members", "phone", "address"]


def register_columns(kind: str) -> list[str]:
    """Return the published register columns for `kind`, excluding geometry."""
    return [
        "num",
        "type_code",
        *(["floors"] if kind == "house" else []),
        *_VALUATION_COLUMNS,
        *_HOUSEHOLD_COLUMNS,
    ]


def is_house() -> Column:
    return col("kind") == "house"


def taking_group_key() -> Column:
    """Return the key for parcels taken together: the building key for houses, otherwise the parcel number."""
    return when(is_house(), building_key()).otherwise(col("num")).alias("lot")


def compute_takings(
    registry: Registry,
    hits: DataFrame | None = None,
    scenario_keys: Sequence[str] = (),
    include_geom: bool = False,
) -> DataFrame:
    """Return one row per taken field, pond and house, with its area, district and record.

    `hits` is the output of `find_shape_hits`, by default for the planned corridor. `scenario_keys` are the
    columns that identify its scenarios. With `include_geom`, land keeps the `geom` of its hit and houses get
    their footprint. `recorded_owner` and `recorded_type` hold the source values, even if unmatched.
    """
    hits = find_shape_hits(registry) if hits is None else hits
    spatial_columns = ["district", "geom"] if include_geom else ["district"]
    taking_dfs = []
    if land_kinds := [kind for kind in registry.kinds if kind != "house"]:
        land_hits = hits.where(~is_house()).select(
            *scenario_keys, *PARCEL_KEY, taking_group_key(), "area", *spatial_columns
        )
        taking_dfs.append(
            land_hits.join(
                _select_record_columns(registry.only(*land_kinds)), PARCEL_KEY, "left"
            ).fillna(False, "recorded")
        )
    if "house" in registry.kinds:
        houses = registry.only("house")
        buildings = (
            hits.where(is_house()).select(*scenario_keys, taking_group_key()).distinct()
        )
        units = skew_join(
            _select_record_columns(houses).withColumn("lot", taking_group_key()),
            buildings,
            ["lot"],
        )
        footprint_columns = (whole_area().alias("area"), *spatial_columns)
        if include_geom:
            taking_dfs.append(
                with_outlines(
                    units.join(current_gids(houses), PARCEL_KEY, "left"),
                    houses,
                    *footprint_columns,
                )
            )
        else:
            taking_dfs.append(
                units.join(
                    current_shapes(houses, *footprint_columns), PARCEL_KEY, "left"
                )
            )
    return union_by_name(taking_dfs).drop("gid")


def prefilter_registry(hits: DataFrame, registry: Registry) -> Registry:
    """Prefilter the registry to the records and owners relevant to materialized `hits`. False positives may remain."""
    hit_count = hits.count()
    lot_filter = Sieve.of(
        hits.select("kind", taking_group_key()), ["kind", "lot"], hit_count
    )
    for kind in registry.kinds:
        records = (
            registry.table(f"{kind}_records")
            .withColumn("kind", lit(kind))
            .withColumn("lot", taking_group_key())
        )
        registry = registry.with_tables(
            **{f"{kind}_records": lot_filter.passing(records).drop("kind", "lot")}
        )
    owner_filter = Sieve.of(registry.records, ["owner_id"], hit_count)
    return registry.with_tables(owners=owner_filter.passing(registry.table("owners")))


def with_price(takings: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join takings to prices and compute `area_money`."""
    joined = takings.join(
        prices.withColumn("recorded_type", col("type_code")),
        ["kind", "recorded_type"],
        "left",
    )
    return joined.withColumn(
        "area_money", area_money(*map(col, ("kind", "area", "floors", "price")))
    )


def with_owner(takings: DataFrame, owners: DataFrame) -> DataFrame:
    """Left join takings to owners; `owner_id` is null if the recorded owner has no match."""
    return takings.join(
        owners.withColumn("recorded_owner", col("owner_id")), "recorded_owner", "left"
    )


def with_valuation(takings: DataFrame, registry: Registry) -> DataFrame:
    """Enrich takings with price, owner, household supplement and total to produce register rows."""
    return (
        with_owner(with_price(takings, registry.prices), registry.owners)
        .withColumn("members_price", members_price(col("members"), col("area_money")))
        .withColumn("sum_money", col("area_money") + col("members_price"))
    )


def build_registers(
    registry: Registry, hits: DataFrame | None = None, scenario_keys: Sequence[str] = ()
) -> DataFrame:
    """Build register rows for every kind in the registry. See `compute_takings` for the arguments."""
    return with_valuation(compute_takings(registry, hits, scenario_keys), registry)


def household_supplements(register_rows: DataFrame) -> DataFrame:
    """Return the household size supplement for every taken house and for taken land with a known owner."""
    payable = register_rows.where(is_house() | isnotnull("owner_id"))
    return payable.select(
        *PARCEL_KEY, "owner_id", "members", "area_money", "members_price"
    )


def owned_records(registry: Registry) -> DataFrame:
    """Return the records that have a match in the owners table."""
    return registry.records.join(registry.owners, "owner_id", "left_semi")


def record_prices(registry: Registry) -> DataFrame:
    """Return kind, num, floors and price for records whose type is in the price list."""
    return registry.records.join(registry.prices, ["kind", "type_code"]).select(
        *PARCEL_KEY, "floors", "price"
    )


def _select_record_columns(registry: Registry) -> DataFrame:
    select_exprs = (
        "owner_id AS recorded_owner",
        "type_code AS recorded_type",
        "true AS recorded",
    )
    return registry.records.selectExpr(*PARCEL_KEY, "floors", *select_exprs)
