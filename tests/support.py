"""Helpers for comparing Spark results with each other and with the SQL specifications."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from smeltlake.specs import SqlSpecs
from smeltlake.storage.table import Table

SPECS = SqlSpecs()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet feeds in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_spec(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL specification and return its result."""
    return run_sql(data_dir, SPECS.statement(name))


def run_spec_as_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Run the named SQL specification and return a pandas DataFrame for brute-force checks."""
    return run_spec(data_dir, name).to_pandas()


def plain(value):
    """Normalize a value for comparison: convert timestamps to naive UTC and sort map entries."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, list) and all(isinstance(entry, tuple) for entry in value):
        return sorted(value)
    return value


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries of normalized values."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: plain(value) for name, value in row.items()} for row in table.to_pylist()
    ]


def rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, sorted by a key that tolerates small floating-point differences."""
    if isinstance(result, (DataFrame, pa.Table)):
        result = [tuple(record.values()) for record in records(result)]

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(result, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that two results have the same rows, in any order."""
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\nshould be\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows should be {len(expected_rows)}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that a Spark result has the same columns, types and rows as a SQL result."""
    actual_table = actual.toArrow()
    assert _get_column_types(actual_table) == _get_column_types(
        expected
    ), f"\n{_get_column_types(actual_table)}\nshould be\n{_get_column_types(expected)}"
    assert_same_rows(actual_table, expected)


def list_data_files(table: Table) -> set[str]:
    """Return the paths of a table's data files."""
    return {urlparse(row.path).path for row in table.file_sizes().collect()}


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(column.name, column.type.id) for column in table.schema]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
