"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

# Maps DuckDB type names to Spark type names where the two differ.
_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "double[]": "array<double>",
    "bigint[]": "array<bigint>",
}


def run_sql(sql: str, source: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables in ``source`` and return its (name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        types = [str(data_type).lower() for data_type in result.types]
        return [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, types)
        ], result.fetchall()


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or str(
            actual
        ) == str(expected)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing doubles with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    diffs = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _is_close(left, right)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {diffs[:1]}"
    assert not diffs, f"{len(diffs)} rows differ; got, then expected: {diffs[0]}"


def assert_sorted(rows: Sequence[Row], sort_columns: Sequence[str]) -> None:
    """Assert that the rows are sorted by ``sort_columns`` in ascending order, nulls first."""
    keys = [
        [(row[name] is not None, row[name]) for name in sort_columns] for row in rows
    ]
    assert keys == sorted(keys), f"not sorted by {sort_columns}"


def assert_matches_sql(
    actual: DataFrame, sql: str, source: str, sort_columns: Sequence[str] = ()
) -> None:
    """Assert that the schema and rows match the DuckDB query and that the rows are sorted by ``sort_columns``."""
    expected_dtypes, expected = run_sql(sql, source)
    assert (
        actual.dtypes == expected_dtypes
    ), f"{actual.dtypes} instead of {expected_dtypes}"
    rows = actual.collect()
    assert_same_rows(rows, expected)
    assert_sorted(rows, sort_columns)
