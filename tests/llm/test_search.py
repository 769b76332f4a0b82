import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import collect_tuples
from tests.llm.corpus import with_conflicting_columns
from wayleave.llm import search
from wayleave.llm.metric_tree import MTree
from wayleave.llm.search import quantize, top_inner_products

VECTORS = "vec_id long, vector array<long>"
QUERIES = "query_id long, vector array<long>"
LONG_MIN = -(2**63)


def brute_force_top_k(vectors, queries, k: int) -> list[tuple]:
    result = []
    for query_id, query in queries:
        products = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
        )
        ranked = sorted(
            (-min(max(score, LONG_MIN), ~LONG_MIN), vec_id)
            for score, vec_id in products
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return result


def search_tree(tree: MTree, queries: np.ndarray, k: int) -> list[tuple]:
    top_k = tree.search(
        queries, k, np.arange(len(queries)), np.full(len(queries), LONG_MIN)
    )
    return [
        (query, idx + 1, top_k.ids[query, idx], top_k.scores[query, idx])
        for query, idx in zip(*np.nonzero(top_k.found))
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 10**6),
    st.integers(1, 150),
    st.integers(0, 4),
    st.sampled_from([0, 1, 3, 1000, 10**9, 10**18]),
)
def test_tree_search_matches_brute_force(seed, num_vectors, num_dims, scale):
    vectors = np.random.default_rng(seed).integers(
        -scale, scale + 1, (num_vectors, num_dims)
    )
    rows = list(enumerate(vectors.tolist()))
    tree = MTree(np.arange(num_vectors), vectors, leaf_size=4, fanout=3)
    assert search_tree(tree, vectors[:6], 3) == brute_force_top_k(rows, rows[:6], 3)
    assert all(len(page.rows) <= (3 if page.children else 4) for page in tree.pages)


def test_bounds_prune_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-1000, 1000, (40, 16))[np.arange(4000) % 40] + rng.integers(
        -20, 20, (4000, 16)
    )
    rows = list(enumerate(vectors.tolist()))
    tree = MTree(np.arange(4000), vectors, leaf_size=32)
    assert search_tree(tree, vectors[:20], 10) == brute_force_top_k(rows, rows[:20], 10)
    assert tree.computed < 0.15 * 20 * 4000


@pytest.mark.parametrize("per_lot", [8192, 7])
def test_top_inner_products_matches_brute_force(spark, monkeypatch, per_lot):
    monkeypatch.setattr(search, "COMPONENTS_PER_LOT", per_lot * search.MIN_WIDTH)
    vectors = (
        np.random.default_rng(0).integers(-4, 5, (120, 5)).tolist()
        + [[3, 3, 3, 3, 3]] * 60
    )
    rows = list(enumerate(vectors))
    rows += [
        (-10, []),
        (190, [9, 9]),
        (200, [0] * 5),
        (210, [2**62, 2**62, 1]),
        (5, vectors[5]),
    ]
    query_rows = [row for row in rows if row[0] % 10 == 0]
    invalid_rows = [(None, [9] * 5), (300, None), (310, [9, None])]
    result_df = top_inner_products(
        with_conflicting_columns(spark.createDataFrame(rows + invalid_rows, VECTORS)),
        with_conflicting_columns(
            spark.createDataFrame(query_rows * 2 + invalid_rows, QUERIES)
        ),
        k=5,
    )
    assert sorted(collect_tuples(result_df)) == sorted(
        brute_force_top_k(rows, query_rows, 5)
    )


def test_external_queries_return_all_vectors_when_fewer_than_k(spark):
    vectors = spark.createDataFrame([(1, [1]), (2, [2])], VECTORS)
    queries = spark.createDataFrame([(1, [-3])], QUERIES)
    assert sorted(
        collect_tuples(top_inner_products(vectors, queries, skip_own=False))
    ) == [(1, 1, 1, -3), (1, 2, 2, -6)]
    assert top_inner_products(vectors.limit(0), queries).collect() == []
    assert top_inner_products(vectors, queries.limit(0)).collect() == []


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.0001],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
        ([],),
    ]
    quantized_df = spark.createDataFrame(rows, "embedding array<float>").select(
        quantize(col("embedding"))
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
        [],
    ]
