"""Exact top-k search by inner product, over a forest of M-trees.

Vectors are sorted by sign hash and split into equal-size batches, one per tree, regardless of skew.
A query first searches its home tree, the one matching its sign hash. Its k-th score there is a lower
bound used to prune all other trees from the root down. Queries are processed in blocks.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    coalesce,
    col,
    desc,
    expr,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from wayleave.kernels.arrays import expand_counts
from wayleave.llm.metric_tree import MTree
from wayleave.llm.tables import checkpoint_dataframe
from wayleave.operators.frames import skew_join, spread
from wayleave.operators.ordering import SlicedWindow, row_number, top_n_per_group

# Vector components per tree or query block: 8,192 vectors of 64 dimensions.
COMPONENTS_PER_LOT = 1 << 19
MIN_WIDTH = 64

_NO_LOWER_BOUND = -(2**63)
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Map each component x to floor(scale * x). Null if the vector is null or has a null or non-finite component."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, skip_own: bool = True
) -> DataFrame:
    """Find the top `k` of `vectors` (vec_id, vector) by inner product for each of `queries` (query_id, vector).

    Vectors are arrays of integers. Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id. With `skip_own`, matches where vec_id equals query_id are excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores
    are clamped to the range of a long. Duplicate vectors are matched individually; queries are
    deduplicated by query_id, keeping the greatest vector. Other columns are ignored, and the result
    is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors = checkpoint_dataframe(_filter_valid_vectors(vectors, "vec_id"))
    queries = checkpoint_dataframe(
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.max("vector").alias("vector"))
    )
    (num_vectors, vector_dim), (num_queries, query_dim) = (
        df.agg(F.count("*"), greatest(F.max(F.size("vector")), lit(MIN_WIDTH))).first()
        for df in (vectors, queries)
    )
    batch_size = max(COMPONENTS_PER_LOT // max(vector_dim, query_dim), 1)
    num_trees, num_blocks = (
        max(math.ceil(count / batch_size), 1) for count in (num_vectors, num_queries)
    )
    direction = _sign_hash(num_trees.bit_length() + 4)
    forest = checkpoint_dataframe(
        _assign_batch_ids(
            vectors.withColumn("direction", direction),
            [],
            ["direction", "vec_id"],
            batch_size,
            "tree",
        )
    )

    home_trees = forest.groupBy("direction").agg(F.min("tree").alias("tree"))
    routed_queries = skew_join(
        queries.withColumn("direction", direction),
        home_trees.hint("merge"),
        ["direction"],
        "left",
    )
    routed_queries = checkpoint_dataframe(
        _assign_batch_ids(
            routed_queries.fillna({"tree": 0}),
            ["tree"],
            ["query_id"],
            batch_size,
            "block",
        )
    )
    home_vectors = forest.join(
        routed_queries.select("tree", "block").distinct().hint("merge"), "tree"
    )
    home_matches = checkpoint_dataframe(
        _search(
            home_vectors,
            routed_queries.withColumn("floor", lit(_NO_LOWER_BOUND)),
            k,
            skip_own,
        )
    )

    lower_bounds = home_matches.groupBy("query_id").agg(
        when(F.count("*") == k, F.min("score")).alias("floor")
    )
    fanout_queries = (
        routed_queries.withColumnRenamed("tree", "home")
        .join(lower_bounds.hint("merge"), "query_id", "left")
        .withColumn("floor", coalesce("floor", lit(_NO_LOWER_BOUND)))
        .withColumn("block", pmod(xxhash64("query_id"), lit(num_blocks)))
        .withColumn("tree", _explode_range(num_trees))
        .where("tree != home")
    )
    fanout_matches = _search(
        forest.withColumn("block", _explode_range(num_blocks)),
        fanout_queries,
        k,
        skip_own,
    )
    ranked = top_n_per_group(
        home_matches.union(fanout_matches),
        ["query_id"],
        [desc("score"), asc("vec_id")],
        k,
        "rank",
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, key: str) -> DataFrame:
    typed = df.select(col(key).cast("long"), col("vector").cast("array<long>"))
    return typed.where(col(key).isNotNull() & forall("vector", lambda x: x.isNotNull()))


def _sign_hash(bits: int) -> Column:
    """Encode the signs of a vector's first `bits` components as a string."""
    return array_join(
        transform(
            F.slice("vector", 1, bits), lambda x: when(x < 0, "-").otherwise("+")
        ),
        "",
    )


def _explode_range(count: int) -> Column:
    return expr(f"explode(sequence(0L, {count - 1}L))")


def _assign_batch_ids(
    df: DataFrame, partition_by: list[str], order_by: list[str], size: int, name: str
) -> DataFrame:
    """Assign a zero-based id to each batch of `size` consecutive rows within a group."""
    window = SlicedWindow(partition_by, order_by)
    numbered = window.apply(window.slice(df), place=row_number())
    return numbered.selectExpr(*df.columns, f"(place - 1) div {size} AS {name}")


def _search(
    vectors: DataFrame, queries: DataFrame, k: int, skip_own: bool
) -> DataFrame:
    """Search each tree with every query block routed to it."""

    def search_tree(vector_batch: pa.Table, query_block: pa.Table) -> pa.Table:
        if not vector_batch.num_rows or not query_block.num_rows:
            return pa.table(
                {
                    name: pa.array([], pa.int64())
                    for name in ("query_id", "vec_id", "score")
                }
            )
        matrix = _to_padded_matrix(
            pa.concat_arrays(
                [*vector_batch["vector"].chunks, *query_block["vector"].chunks]
            )
        )
        query_ids = query_block["query_id"].to_numpy()
        tree = MTree(vector_batch["vec_id"].to_numpy(), matrix[: vector_batch.num_rows])
        top_k = tree.search(
            matrix[vector_batch.num_rows :],
            k,
            query_ids if skip_own else None,
            query_block["floor"].to_numpy(),
        )
        matched_query_ids = query_ids[np.nonzero(top_k.found)[0]]
        return pa.table(
            {
                "query_id": matched_query_ids,
                "vec_id": top_k.ids[top_k.found],
                "score": top_k.scores[top_k.found],
            }
        )

    def group_by_tree_and_block(df: DataFrame, *columns: str) -> GroupedData:
        # Both sides share lineage, so alias the keys to avoid ambiguous column references.
        keyed = df.selectExpr("tree AS tree", "block AS block", *columns)
        return spread(keyed, "tree", "block").groupBy("tree", "block")

    vector_groups = group_by_tree_and_block(vectors, "vec_id", "vector")
    query_groups = group_by_tree_and_block(queries, "query_id", "vector", "floor")
    return vector_groups.cogroup(query_groups).applyInArrow(search_tree, _RESULT_SCHEMA)


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[expand_counts(lengths)] = vectors.flatten().to_numpy()
    return matrix
