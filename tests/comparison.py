"""Helpers for comparing a job's output with the result of its SQL definition."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from curul.definitions import read_sql
from curul.sources.raw import SCHEMAS


def run_sql(sql: str, source: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the raw tables in ``source`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def run_sql_file(file: str, source: str) -> list[tuple]:
    """Run one of the library's SQL files and return its rows."""
    return run_sql(read_sql(file), source)[1]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(df: DataFrame, expected_rows: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order, comparing floats with a tolerance."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected_rows)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"unmatched rows: {(actual[len(expected) :] or expected[len(actual) :])[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, source: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the query result."""
    columns, rows = run_sql(sql, source)
    assert df.columns == columns
    assert_rows(df, rows)


def get_executed_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan. Once its rows have been collected, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            (index, f"{value:.7e}")
            for index, value in enumerate(row)
            if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)
