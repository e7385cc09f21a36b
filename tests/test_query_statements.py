"""Test each query that has a reference SQL statement against DuckDB's result for it."""

import pyarrow as pa
import pytest

from starsieve.queries import sql
from tests.support.compare import assert_rows, connect_duckdb


def get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(answer, data_dir, name):
    expected = connect_duckdb(data_dir).sql(sql.build_statement(name)).to_arrow_table()
    result = answer(name, data_dir)
    assert get_column_types(result) == get_column_types(expected)
    assert_rows(result, expected.to_pylist())
