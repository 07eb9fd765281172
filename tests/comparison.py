"""Helpers for comparing Spark results with DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Table = DataFrame | pa.Table

TABLES = (
    "geo_events",
    "geo_events_delta",
    "geo_cities",
    "geo_localities",
    "city_timezones",
    "user_positions",
)


def run_sql(folder: str | Path, query: str, log_filter: str = "true") -> pa.Table:
    """Run a DuckDB query on the tables in ``folder``, applying ``log_filter`` to ``geo_events``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            select_sql = f"SELECT * FROM '{folder}/{table}.parquet'"
            condition = log_filter if table == "geo_events" else "true"
            connection.execute(f"CREATE VIEW {table} AS {select_sql} WHERE {condition}")
        return pa.table(connection.sql(query))


def to_sorted_rows(table: Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(actual: Table, expected: Table | Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows = to_sorted_rows(actual)
    if isinstance(expected, (DataFrame, pa.Table)):
        expected_rows = to_sorted_rows(expected)
    else:
        expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{left} instead of {right}"
        assert len(left) == len(right)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, folder: str | Path, query: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the query result."""
    actual_table = actual.toArrow()
    expected_table = run_sql(folder, query)
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert_same_rows(actual_table, expected_table)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        is_list = pa.types.is_list(dtype) or pa.types.is_large_list(dtype)
        return (
            f"list of {format_type(dtype.value_type)}"
            if is_list
            else str(dtype).replace("large_", "")
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot change the order."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [math.inf if math.isnan(v) else v for v in row if isinstance(v, float)]
    return non_floats, floats


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right
