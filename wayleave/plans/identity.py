"""Entity resolution for mistyped owner IDs and duplicate households."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    levenshtein,
    struct,
    translate,
    trim,
)

from wayleave.operators.components import label_components, build_links_by_key
from wayleave.operators.frames import skew_join
from wayleave.plans.layers import PARCEL_KEY
from wayleave.session import materialize
from wayleave.sources.registry import Registry


def suggest_owner_ids(registry: Registry) -> DataFrame:
    """Suggest owner IDs within edit distance 1 for records with an unmatched owner ID.

    Blocking keys avoid comparing all pairs. Two IDs are within one edit only if they are equal
    after deleting a character at the same position in both, or from just one of them. Candidates
    are found with an equi-join on these keys and then verified by Levenshtein distance.
    """
    unmatched_records = materialize(
        registry.records.where("owner_id IS NOT NULL")
        .join(registry.owners, "owner_id", "left_anti")
        .select(
            *PARCEL_KEY,
            col("owner_id").alias("recorded_id"),
            translate(
                trim("owner_id"), string.ascii_lowercase, string.ascii_uppercase
            ).alias("cleaned"),
        )
    )
    # Each join key hashes a deletion position in the owner ID and the remaining characters; position 0 deletes nothing.
    owner_keys = _keys("length(owner_id)", "i", _delete_char_sql("owner_id"))
    missing_char_keys = _keys("length(cleaned) + 1", "i", "cleaned")
    substituted_char_keys = _keys("length(cleaned)", "i", _delete_char_sql("cleaned"))
    extra_char_keys = _keys("length(cleaned)", "0", _delete_char_sql("cleaned"))
    probe_keys = array_distinct(
        concat(missing_char_keys, substituted_char_keys, extra_char_keys)
    )

    owner_index = registry.owners.select("owner_id", explode(owner_keys).alias("key"))
    probes = (
        unmatched_records.select("cleaned")
        .distinct()
        .select("cleaned", explode(probe_keys).alias("key"))
    )
    best_matches = (
        probes.join(owner_index.hint("merge"), "key")
        .groupBy("cleaned", levenshtein("cleaned", "owner_id").alias("distance"))
        .agg(
            count_distinct("owner_id").alias("candidates"),
            F.min("owner_id").alias("suggested_id"),
        )
        .where("distance <= 1")
        .groupBy("cleaned")
        .agg(F.min(struct("distance", "candidates", "suggested_id")).alias("best"))
    )
    suggestions = skew_join(unmatched_records, best_matches, ["cleaned"], "left")
    return suggestions.select(*PARCEL_KEY, "recorded_id", "best.*").fillna(
        0, "candidates"
    )


def duplicate_households(owners: DataFrame) -> DataFrame:
    """Find duplicate households as connected components of owners sharing a name and either a phone or an address."""
    match_keys = owners.selectExpr(
        "owner_id",
        "lower(trim(owner_name)) AS name",
        "posexplode(array(phone, address)) AS (detail, text)",
    )
    links = build_links_by_key(
        match_keys.where("name != '' AND text != ''"),
        "owner_id",
        ["name", "detail", "text"],
    )
    owner_components = label_components(
        owners.select("owner_id"), "owner_id", links, "household_id"
    )
    duplicate_counts = (
        owner_components.groupBy("household_id")
        .agg(count("*").alias("entry_count"))
        .where("entry_count > 1")
    )
    return skew_join(owner_components, duplicate_counts, ["household_id"])


def _delete_char_sql(column: str) -> str:
    return f"concat(left({column}, i - 1), substring({column}, i + 1))"


def _keys(max_index_sql: str, position_sql: str, remainder_sql: str) -> Column:
    """Build an array of hashed join keys, one for each i from 0 to `max_index_sql` inclusive."""
    return expr(
        f"transform(sequence(0, {max_index_sql}), i -> xxhash64({position_sql}, {remainder_sql}))"
    )
