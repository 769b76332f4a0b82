"""Per-household aggregations of the compensation registers."""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from wayleave.operators.ordering import (
    SlicedWindow,
    group_size,
    row_number,
    running_sum,
    top_n_per_group,
)
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import KINDS

ENTRIES_PER_PAGE = 20
_REPORT_KIND_ORDER = ("house", "field", "pond")


def joined_totals(register_rows: DataFrame, owners: DataFrame) -> DataFrame:
    """Reproduce the existing totals report per owner and kind. These are not the amounts owed.

    That report joins the three registers on owner before summing, so join fan-out counts each
    amount once per combination of the owner's takings of other kinds. Multiplying by the fan-out
    gives the same figures without performing that join. Use `amounts_due` for payments.
    """
    inflated_totals = (
        (col(f"{kind}_money") * _join_fanout(kind)).alias(f"{kind}_money")
        for kind in _REPORT_KIND_ORDER
    )
    return _aggregate_by_owner(register_rows, owners).select(
        "owner_id", "owner_name", *inflated_totals
    )


def amounts_due(register_rows: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute each owner's amount due, counting each taking once, and how much `joined_totals` overstates it."""
    overstatement = sum(
        coalesce(col(f"{kind}_money") * (_join_fanout(kind) - 1), lit(0.0))
        for kind in KINDS
    )
    return _aggregate_by_owner(register_rows, owners).select(
        "owner_id",
        "owner_name",
        coalesce("takings", lit(0)).alias("takings"),
        *(f"{kind}_money" for kind in _REPORT_KIND_ORDER),
        "total_due",
        when(col("total_due").isNotNull(), overstatement).alias("overstated"),
    )


def build_owner_statements(register_rows: DataFrame) -> DataFrame:
    """Paginate each owner's takings, with a running total through the end of each page."""
    entry_columns = ["kind", "num", "area", "sum_money"]
    owner_columns = ["owner_id", "owner_name", "address"]
    window = SlicedWindow(["owner_id"], ["kind", "num"])
    line_items = window.apply(
        window.slice(
            register_rows.where("owner_id IS NOT NULL").select(
                *owner_columns, *entry_columns
            )
        ),
        line=row_number(),
        lines=group_size(),
        so_far=running_sum(col("sum_money")),
    )
    page_number, page_count = (
        ceil(col(name) / ENTRIES_PER_PAGE).cast("int") for name in ("line", "lines")
    )
    return (
        line_items.groupBy(
            *owner_columns, page_number.alias("page"), page_count.alias("pages")
        )
        .agg(
            sort_array(collect_list(struct(*entry_columns))).alias("entries"),
            max_by("so_far", "line").alias("running_money"),
        )
        .select(
            "owner_id",
            "page",
            "pages",
            "owner_name",
            "address",
            "entries",
            "running_money",
        )
    )


def top_owners_by_district(register_rows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the owners with the largest priced claims per district. Ties to the cent are broken by `owner_id`."""
    claims = (
        register_rows.where("sum_money IS NOT NULL")
        .groupBy("district", "owner_id", "owner_name")
        .agg(count("*").alias("takings"), F.sum("sum_money").alias("money"))
    )
    ranked = top_n_per_group(
        claims,
        ["district"],
        [F.round("money", 2).desc(), asc("owner_id")],
        top_n,
        "place",
    )
    return ranked.select(
        "district", "place", "owner_id", "owner_name", "takings", "money"
    )


def displaced_households(registry: Registry, house_register: DataFrame) -> DataFrame:
    """Return owners who lose all their houses, with their total housing losses and compensation."""
    losses = house_register.groupBy("owner_id", "owner_name", "members").agg(
        count("*").alias("houses"),
        count_distinct("lot").alias("buildings"),
        expr("sum(area * floors) AS floor_area"),
        F.sum("sum_money").alias("sum_money"),
    )
    return filter_owners_losing_all_houses(losses, registry).select(losses.columns)


def filter_owners_losing_all_houses(losses: DataFrame, registry: Registry) -> DataFrame:
    """Keep rows where `houses` equals the number of house records for that `owner_id`."""
    house_counts = (
        registry.only("house")
        .records.groupBy("owner_id")
        .agg(count("*").alias("houses"))
    )
    return losses.join(house_counts, ["owner_id", "houses"], "left_semi")


def compute_owner_balances(register_rows: DataFrame) -> DataFrame:
    """Compute the taking count, unpriced count and amount due for each owner with takings."""
    return (
        register_rows.where("owner_id IS NOT NULL")
        .groupBy("owner_id")
        .agg(
            count("*").alias("takings"),
            count_if(isnull("sum_money")).alias("unpriced"),
            F.sum("sum_money").alias("total_due"),
        )
    )


def _aggregate_by_owner(register_rows: DataFrame, owners: DataFrame) -> DataFrame:
    totals = register_rows.groupBy("owner_id").agg(
        count("*").alias("takings"),
        F.sum("sum_money").alias("total_due"),
        *(expr(f"count_if(kind = '{kind}') AS {kind}_rows") for kind in KINDS),
        *(
            expr(f"sum(sum_money) FILTER (WHERE kind = '{kind}') AS {kind}_money")
            for kind in KINDS
        ),
    )
    return owners.select("owner_id", "owner_name").join(totals, "owner_id", "left")


def _join_fanout(kind: str) -> Column:
    return reduce(
        mul,
        (
            greatest(f"{other_kind}_rows", lit(1.0))
            for other_kind in KINDS
            if other_kind != kind
        ),
    )
