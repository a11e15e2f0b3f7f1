"""Helpers for comparing Spark results with DuckDB results."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from scholarspark.plans.definitions import inline_views
from tests.runs import Run

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "array<string>": "VARCHAR[]",
}


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and the views that define the reports."""
    return connect_duckdb(data_dir).sql(inline_views(sql)).fetchall()


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_non_float_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def assert_matches_sql(run: Run, sql: str) -> None:
    """Assert that the result has the same column names, column types and rows as the SQL query."""
    connection = connect_duckdb(run.data_dir)
    expected_schema = [row[:2] for row in connection.sql(f"DESCRIBE {sql}").fetchall()]
    assert [
        (name, _DUCKDB_TYPES[dtype]) for name, dtype in run.dtypes
    ] == expected_schema
    assert_same_rows(run.rows, connection.sql(sql).fetchall())
