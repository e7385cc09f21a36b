"""Helpers for comparing results while ignoring row order."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.datasets import TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view of each table."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def _row_sort_key(row: dict) -> tuple:
    exact_key = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_key, [
        value for value in row.values() if isinstance(value, float) and value == value
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected: list[dict]) -> None:
    """Assert that a result has the expected rows and column order, ignoring row order."""
    actual = collect_rows(result)
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(row) == list(expected_row)
        mismatches = [
            name for name in row if not _values_equal(row[name], expected_row[name])
        ]
        assert (
            not mismatches
        ), f"{mismatches}: got {str(row)[:600]}, wanted {str(expected_row)[:600]}"
