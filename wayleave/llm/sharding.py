"""Sharding by best-fit decreasing: whole groups, largest first, each into the fullest shard with room.

Groups of equal size are interchangeable, so bin packing needs only a histogram of group sizes.
Spark computes the histogram, the driver assigns rank ranges of each size to shards, and Spark ranks the
groups and joins them to that plan. This gives a global packing without loading the table into one task.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
)

from wayleave.llm.balanced_tree import BalancedTree
from wayleave.llm.tables import checkpoint_dataframe
from wayleave.operators.frames import skew_join
from wayleave.operators.ordering import SlicedWindow, row_number

# Sizes are rounded up to this many significant bits, adding under 0.05% and leaving at most 110,000 distinct values.
SIZE_BITS = 12
ROW_OVERHEAD = 8

_RANKS_PER_BLOCK = 1024

# (size, group count) pairs in descending order of size.
Histogram = Sequence[tuple[int, int]]


class ShardAssignment(NamedTuple):
    """An assignment of `count` equal-size groups, starting at rank `first`, to one shard."""

    size: int
    first: int
    count: int
    shard: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[ShardAssignment]:
    """Pack the groups into shards of `capacity`. An oversized group gets its own shard.

    The best-fit shard stays the best fit for as long as the size fits, so equal-size groups are assigned in bulk.
    """
    shards_by_free_space = BalancedTree()
    num_shards = 0
    assignments = []
    for size, num_groups in histogram:
        num_assigned = 0
        while num_assigned < num_groups:
            free_space, shard = shards_by_free_space.pop_ceiling((size, 0)) or (
                capacity,
                num_shards,
            )
            num_shards = max(num_shards, shard + 1)
            count = (
                min(num_groups - num_assigned, max(free_space // size, 1))
                if size
                else num_groups
            )
            assignments.append(ShardAssignment(size, num_assigned, count, shard))
            shards_by_free_space.add((free_space - count * size, shard))
            num_assigned += count
    return assignments


def find_min_capacity(histogram: Histogram, shards: int) -> int:
    """Search upward from an even split for a near-minimal capacity that needs at most `shards` shards."""
    total_size = sum(size * num_groups for size, num_groups in histogram)
    remaining_shards = shards
    for size, num_groups in histogram:
        if size * remaining_shards <= total_size:
            break
        total_size = total_size - size * num_groups
        remaining_shards = remaining_shards - num_groups

    def is_feasible(capacity: int) -> bool:
        return all(
            assignment.shard < shards
            for assignment in best_fit_decreasing(histogram, capacity)
        )

    low = high = -(-total_size // remaining_shards)
    step = tolerance = max(high >> SIZE_BITS, 1)
    while not is_feasible(high):
        low, high, step = high, high + step, 2 * step
    while high - low > tolerance:
        middle = (low + high) // 2
        low, high = (low, middle) if is_feasible(middle) else (middle, high)
    return high


def assign_shards(
    df: DataFrame,
    size_col: str,
    group_col: str,
    key_col: str,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add `shard` and `slot` columns, both contiguous from 0. Rows with equal `group_col` share a shard.

    Pass `capacity` to get as few shards as best fit allows, or `shards` to get that many of nearly equal
    size. Only a single oversized group can exceed the capacity. Slots are ordered by group and `key_col`.

    Null group keys form one group. A null or negative size counts as 0. Duplicate rows each get a slot.
    Other columns pass through unless they share an output column's name, and are shuffled, so keep rows
    narrow. Empty input gives empty output, and with few groups some shards may be unused.
    """
    if (capacity is None) == (shards is None) or (
        shards if capacity is None else capacity
    ) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    keyed = checkpoint_dataframe(
        df.select(
            struct("*").alias("row"),
            col(group_col).alias("group"),
            col(key_col).alias("key"),
            greatest(col(size_col).cast("long"), lit(0)).alias("size"),
        )
    )
    size_window = SlicedWindow(["size"], ["group"])
    groups = size_window.slice(
        keyed.groupBy("group").agg(_round_up_size(F.sum("size")).alias("size"))
    )
    histogram = sorted(
        map(tuple, groups.groupBy("size").count().collect()), reverse=True
    )
    assignments = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )

    columns = {
        name: pa.array(
            [getattr(assignment, name) for assignment in assignments], pa.int64()
        )
        for name in ShardAssignment._fields
    }
    blocks = expr(
        f"explode(sequence(first div {_RANKS_PER_BLOCK}, (first + count - 1) div {_RANKS_PER_BLOCK}))"
    )
    plan = df.sparkSession.createDataFrame(pa.table(columns)).withColumn(
        "block", blocks
    )
    group_shards = (
        size_window.apply(groups, place=row_number())
        .selectExpr(
            "group",
            "size",
            "place - 1 AS rank",
            f"(place - 1) div {_RANKS_PER_BLOCK} AS block",
        )
        .join(plan.hint("merge"), ["size", "block"])
        .where("rank >= first AND rank < first + count")
        .selectExpr("group", "cast(shard AS int)")
    )
    shard_window = SlicedWindow(["shard"], ["group", "key"])
    sharded = shard_window.slice(
        skew_join(keyed, group_shards.hint("merge"), ["group"])
    )
    passthrough_cols = (
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    )
    return shard_window.apply(sharded, place=row_number()).select(
        *passthrough_cols, "shard", (col("place") - 1).alias("slot")
    )


def shard_documents(
    docs: DataFrame, *, capacity: int | None = None, shards: int | None = None
) -> DataFrame:
    """Shard `docs` (doc_id, text) with `assign_shards`, returning doc_id, size, text_crc32, shard and slot.

    A row's size is the UTF-8 byte length of its text plus `ROW_OVERHEAD`. Identical texts share a shard.
    Null text is treated as empty. The text itself is never shuffled.
    """
    fingerprints = docs.select(
        *_document_fingerprint_columns(),
        unhex(sha2(_text_bytes(), 256)).alias("digest"),
    )
    return assign_shards(
        fingerprints, "size", "digest", "doc_id", capacity=capacity, shards=shards
    ).drop("digest")


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write the documents to a new directory as Parquet, partitioned by shard and sorted by slot.

    `assignments` comes from `shard_documents`, and multiple tasks write each shard. The null-safe join key
    is doc_id plus the text's size and checksum, so every slot is filled. Rows with the same join key are
    written as copies of one of them. Columns named `shard` or `slot` are replaced.
    """
    keyed_docs = docs.select(
        struct(*_document_fingerprint_columns()).alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    keyed_assignments = assignments.select(
        struct("doc_id", "size", "text_crc32").alias("key"), "shard", "slot"
    )
    passthrough_cols = (
        col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    )
    sharded = keyed_docs.join(keyed_assignments, "key").select(
        *passthrough_cols, "shard", "slot"
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _document_fingerprint_columns() -> list[Column]:
    """Return the columns that identify a document: doc_id, size and text_crc32."""
    size = octet_length(_text_bytes()).cast("long") + ROW_OVERHEAD
    return [col("doc_id"), size.alias("size"), crc32(_text_bytes()).alias("text_crc32")]


def _round_up_size(size: Column) -> Column:
    unit = F.pow(2, greatest(length(F.bin(size)) - SIZE_BITS, lit(0))).cast("long")
    return size + pmod(-size, unit)
