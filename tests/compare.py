"""Helpers for comparing results across engines, ignoring row order."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def to_records(rows) -> list[dict]:
    """Convert a DataFrame, an Arrow table or a list to a list of dictionaries."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def read_table_records(folder: str, table_name: str) -> list[dict]:
    """Read an input table without Spark."""
    return to_records(pq.read_table(f"{folder}/{table_name}.parquet"))


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a statement in DuckDB over the tables in `folder`."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{pattern}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, with a relative tolerance of 1e-9 for floats."""
    left, right = (
        sorted(map(_normalize_value, to_records(rows)), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert _rows_approx_equal(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"


def _normalize_value(value):
    if isinstance(value, dict):
        return {key: _normalize_value(value[key]) for key in sorted(value)}
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return (
        value.astimezone(timezone.utc).isoformat()
        if isinstance(value, datetime)
        else value
    )


def _row_sort_key(row: dict) -> tuple[str, str]:
    non_float_values = [value for value in row.values() if not isinstance(value, float)]
    return repr([row.get("id"), *non_float_values]), repr(row)


def _rows_approx_equal(actual: dict, expected: dict) -> bool:
    return actual.keys() == expected.keys() and all(
        _values_approx_equal(actual[key], expected[key]) for key in actual
    )


def _values_approx_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
