"""Helpers for comparing results regardless of row order and running each query's reference SQL in DuckDB."""

import math
from pathlib import Path

import duckdb

from linkledger.specs import sql_for


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def expected_rows(query_name, data_dir):
    """Run a query's reference SQL and return the rows as dictionaries."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql_for(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_matches_sql(df, query_name, data_dir):
    expected = expected_rows(query_name, data_dir)
    if expected:
        assert df.columns == list(expected[0])
    assert_same_rows(collect_dicts(df), expected)


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert row.keys() == expected_row.keys()
        assert all(
            _values_equal(row[name], expected_row[name]) for name in row
        ), f"\n{row}\nexpected\n{expected_row}"


def _row_sort_key(row):
    values = [row[name] for name in sorted(row)]
    non_floats = [repr(value) for value in values if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in values if isinstance(value, float)]


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
