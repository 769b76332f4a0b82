"""Test queries that have a SQL equivalent against DuckDB, using the medium-sized dataset."""

from importlib.resources import files

import duckdb
import pytest

from tests.brute.answers import REFERENCE_QUERIES
from tests.brute.world import TABLES
from tests.compare import assert_same_rows, collect_tuples
from wayleave.queries import catalogue, sql

SQL_QUERIES = [
    name for name in catalogue() if files(sql).joinpath(f"{name}.sql").is_file()
]


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def database(folder):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        yield connection


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_duckdb(name, results, database):
    expected = database.sql(sql.load_sql(name))
    actual = results[name].result()
    assert actual.column_names == expected.columns
    assert_same_rows(
        collect_tuples(actual),
        expected.fetchall(),
        key_columns=REFERENCE_QUERIES[name][1],
    )
