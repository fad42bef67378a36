"""Helpers for comparing DataFrames with DuckDB results and with each other, ignoring row order."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetwake.queries.dataset import TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_sql(data_dir: str, query: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(query).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    def key(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 7))
        return (0, 0) if value is None else (1, value)

    return tuple(map(key, row))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in sorted order, nulls first, with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that ``result`` has the same column names, column types and rows as the DuckDB query's output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, query)
    assert _column_types(actual) == _column_types(
        expected
    ), f"found {_column_types(actual)}, expected {_column_types(expected)}"
    assert_rows_equal(actual, expected)


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final adaptive plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
