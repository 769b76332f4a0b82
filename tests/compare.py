"""Compare query results, ignoring row order and floating-point rounding error."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, converting nested structs to tuples as well."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [_normalize_value(row) for row in table.to_pylist()]


def assert_same_rows(actual, expected, key_columns: int) -> None:
    """Assert that the rows match and have unique keys. The first `key_columns` columns form the key."""
    actual, expected = list(actual), list(expected)
    actual_by_key, expected_by_key = (
        {row[:key_columns]: row for row in rows} for rows in (actual, expected)
    )
    assert (len(actual_by_key), len(expected_by_key)) == (
        len(actual),
        len(expected),
    ), "a key occurs twice"
    pairs = (
        (actual_by_key.get(key), expected_by_key.get(key))
        for key in {**actual_by_key, **expected_by_key}
    )
    mismatches = [
        f"found {row}\nwanted {other}"
        for row, other in pairs
        if not _approx_equal(row, other)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ:\n" + "\n".join(
        mismatches[:5]
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def _approx_equal(a, b) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_approx_equal, a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-5)
    return a == b
