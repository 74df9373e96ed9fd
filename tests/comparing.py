"""Helpers for comparing Spark results with expected results from DuckDB or plain Python."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from paywarden.sources.schemas import INPUT_SCHEMAS


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input in the directory."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(input_dir, f"{name}.parquet")
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a floating-point tolerance far below 0.01."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{tuple(actual_row)} instead of {tuple(expected_row)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same column names, column order and rows as the DuckDB query result."""
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(collect_rows(df), expected.fetchall())


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-14)
    return actual == expected


def _sort_key(row: Sequence) -> tuple:
    return tuple(
        (value is None, round(value, 9) if isinstance(value, float) else value)
        for value in row
    )
