"""Ranking and window functions for skewed data, where one group may hold a large share of the rows."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from wayleave.session import materialize

_SLICE_COLUMN = "_slice"


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per group. Spark also applies the limit before the shuffle, so hot keys are cheap."""
    return top_n_per_group(
        df, keys, [desc(name) for name in order_by], 1, "_place"
    ).drop("_place")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per group, with their 1-based row number in `rank_col`."""
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_col) <= n)


class SlicedFunction(NamedTuple):
    """A three-phase window function: aggregate each slice, propagate across slices, then finalize each row."""

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def running_sum(value: Column) -> SlicedFunction:
    """Return the cumulative sum through the current row, ignoring nulls. Null until the first non-null value."""

    def finalize(prior_sum: Column, window: WindowSpec) -> Column:
        local_sum = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))
        return coalesce(prior_sum + local_sum, prior_sum, local_sum)

    return SlicedFunction(
        lambda _: F.sum(value),
        lambda summary, window: F.sum(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        finalize,
    )


def row_number() -> SlicedFunction:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_size() -> SlicedFunction:
    """Return the number of rows in the current row's group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedFunction(
        lambda _: count("*"),
        lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*unbounded_frame)
        ),
        lambda total_count, _: total_count,
    )


def lag(value: Column) -> SlicedFunction:
    """Return the previous row's value, or null for the first row of a group."""
    return _offset_function(value, max_by, F.lag)


def lead(value: Column) -> SlicedFunction:
    """Return the next row's value, or null for the last row of a group."""
    return _offset_function(value, min_by, F.lead)


class SlicedWindow:
    """A skew-tolerant `Window.partitionBy(keys).orderBy(order_by)` that splits large groups across tasks.

    `slice` range-partitions the rows into slices of roughly equal size. `apply` evaluates the functions
    within each slice and adjusts the results using one partial aggregate per group and range. The sort
    key must be unique within a group. Rows may be filtered between calls to `apply`.
    """

    def __init__(self, keys: Sequence[str], order_by: Sequence[str]):
        self.keys, self.order = list(keys), list(order_by)

    def slice(self, df: DataFrame) -> DataFrame:
        """Tag rows with their range partition. Range bounds are sampled, so a checkpoint keeps the tags stable."""
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        return materialize(
            partitioned_df.withColumn(
                _SLICE_COLUMN, struct(*self.keys, spark_partition_id().alias("range"))
            )
        )

    def apply(self, sliced_df: DataFrame, **functions: SlicedFunction) -> DataFrame:
        """Add one column per function."""
        across_slices = Window.partitionBy(
            *(f"{_SLICE_COLUMN}.{key}" for key in self.keys)
        ).orderBy(f"{_SLICE_COLUMN}.range")
        within_slice = Window.partitionBy(_SLICE_COLUMN).orderBy(*self.order)
        carry_df = (
            sliced_df.groupBy(_SLICE_COLUMN)
            .agg(
                *(
                    f.summary(struct(*self.order)).alias(name)
                    for name, f in functions.items()
                )
            )
            .withColumns(
                {
                    name: f.carry(col(name), across_slices)
                    for name, f in functions.items()
                }
            )
        )
        return sliced_df.join(carry_df.hint("merge"), _SLICE_COLUMN).withColumns(
            {name: f.finish(col(name), within_slice) for name, f in functions.items()}
        )


def _offset_function(
    value: Column, boundary_agg: Callable, offset_fn: Callable
) -> SlicedFunction:
    # Wrap the value in a struct to distinguish a null value in the adjacent row from a missing row.
    wrapped_value = struct(value.alias("value"))
    return SlicedFunction(
        lambda sort_key: boundary_agg(wrapped_value, sort_key),
        lambda summary, window: offset_fn(summary).over(window),
        lambda boundary_value, window: coalesce(
            offset_fn(wrapped_value).over(window), boundary_value
        )["value"],
    )
