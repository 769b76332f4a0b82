import duckdb
import pytest

from tests.compare import assert_same_rows, collect_tuples
from wayleave.llm import queries, sql

SQL_BY_QUERY = {
    queries.nearest_embeddings: sql.NEAREST_EMBEDDINGS,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
    queries.repeated_substrings: sql.REPEATED_SUBSTRINGS,
    queries.near_duplicate_components: sql.NEAR_DUPLICATE_COMPONENTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    folder = data_dir / "sf0.01"
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "benchmark"):
            conn.read_parquet(str(folder / f"{table}.parquet")).create_view(table)
        expected = conn.sql(SQL_BY_QUERY[query])
        result_df = query(spark, str(folder))
        assert result_df.columns == expected.columns
        assert_same_rows(collect_tuples(result_df), expected.fetchall(), 2)
