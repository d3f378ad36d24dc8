"""Helpers for comparing a DataFrame with the result of a SQL query over the same sources."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from factloom.equivalent_sql import load_sql
from factloom.sources.inputs import SOURCE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in SOURCE_SCHEMAS:
            connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_sql_rows(data_dir: str, query_name: str) -> list[dict]:
    """Run the named SQL query and return its rows."""
    return connect(data_dir).sql(load_sql(query_name)).to_arrow_table().to_pylist()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert collect_sorted_rows(df) == sorted(expected, key=repr)


def _non_float_sort_key(row: dict) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the named SQL query."""
    connection = connect(data_dir)
    actual = df.toArrow()
    expected = connection.sql(load_sql(query_name)).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert connection.from_arrow(actual).types == connection.from_arrow(expected).types
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_non_float_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
