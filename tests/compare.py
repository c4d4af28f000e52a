"""Helpers for comparing Spark results with other DataFrames, Python rows and DuckDB queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.definitions import sql_definition


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert rows match in any order, including duplicates. Floats match to about seven digits."""
    actual_rows, expected_rows = (
        sorted(collect_rows(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row), (row, expected_row)
        assert row == expected_row or all(map(_is_close, row, expected_row)), (
            row,
            expected_row,
        )


def assert_matches_sql(
    result: DataFrame, sql: str, connection: duckdb.DuckDBPyConnection
) -> None:
    """Assert that ``result`` has the same columns, types and rows as a DuckDB query."""
    actual = result.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def assert_matches_definition(result: DataFrame, name: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_matches_sql(result, sql_definition(name), connection)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot misalign the rows."""
    exact_key = repr([value for value in row if not isinstance(value, float)])
    return exact_key, [
        round(value, 7) for value in row if isinstance(value, float) and value == value
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        abs_tol = 1e-12 if min(abs(left), abs(right)) == 0 or abs(left) > 1e-17 else 0
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-7, abs_tol=abs_tol)
    return left == right
