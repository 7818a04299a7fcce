"""Helpers for comparing Spark results with expected rows or DuckDB reference queries."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tapledger.definitions import definition_sql


def run_duckdb(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> list[dict]:
    """Run the named reference query and return its rows."""
    return run_duckdb(definition_sql(name), data_dir).to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, with timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [_normalize_value(row) for row in table.to_pylist()]


def assert_rows_equal(result: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else map(_normalize_value, expected)
    )
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unpaired: {actual_rows[len(expected_rows):][:3]} and {expected_rows[len(actual_rows):][:3]}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a result has the same column names, types and rows as a DuckDB query."""
    expected = run_duckdb(query, data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(result, collect_rows(expected))


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ],
        repr(row),
    )


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right
