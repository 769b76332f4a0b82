"""DataFrame helpers for unions, repartitioning and skewed joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def spread(rows: DataFrame, key: str, *more_keys: str) -> DataFrame:
    """Repartition by key into a fixed number of partitions, for work that is compute-heavy for its data size.

    Unlike round-robin, hash partitioning sends a row to the same partition when a lost executor's tasks are retried.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key, *more_keys
    )


def repartition_and_aggregate(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate in a single shuffle using the partitioning of `spread`, even if some keys are constants."""
    repartitioned = spread(rows.withColumn("_hand", xxhash64(*keys)), "_hand")
    return repartitioned.groupBy("_hand", *keys).agg(*aggregates).drop("_hand")


def skew_join(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a `summary` with few rows per key, using null-safe equality.

    Adaptive query execution splits a hot key's partition only if both sides are shuffled for the join,
    but a side that was just aggregated by the same keys skips that shuffle. Adding a hash to the join
    keys forces it. The keys must have the same types on both sides.
    """
    key_aliases = {key: f"_{key}_of_summary" for key in keys}
    conditions = [
        f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})"
    ]
    conditions += [f"{key} <=> {alias}" for key, alias in key_aliases.items()]
    return rows.join(
        summary.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())
