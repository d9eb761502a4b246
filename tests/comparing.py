"""Helpers for comparing DataFrames with DuckDB query results over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from meterhouse.sources.dataset import SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over views of the dataset's tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query with :func:`run_sql` and return its rows, preserving order."""
    return _rows(run_sql(data_dir, query))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual_table = actual.toArrow()
    assert _get_column_types(actual_table) == _get_column_types(expected)
    assert actual_table.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual_table), _sorted_rows(expected)):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort by non-float columns first so that rounding error cannot reorder rows."""
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return _rows(table.sort_by([(field.name, "ascending") for field in sort_fields]))


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
