"""Helpers for order-insensitive result comparison with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{tuple(actual_row)} is not {tuple(expected_row)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_duckdb_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(query))


def assert_tables_equal(found: pa.Table, wanted: pa.Table) -> None:
    """Assert that both Arrow tables have the same column names, types and rows."""
    assert _columns(found) == _columns(wanted)
    assert found.num_rows == wanted.num_rows
    if not all(
        map(_columns_match, _sort_table(found).columns, _sort_table(wanted).columns)
    ):
        assert_rows_equal(_iter_rows(found), _iter_rows(wanted))


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in scalar_fields])


def _columns_match(found: pa.ChunkedArray, wanted: pa.ChunkedArray) -> bool:
    """Compare whole columns as a fast path. On a mismatch, the caller compares row by row."""
    if not pa.types.is_floating(found.type):
        return found.equals(wanted)
    all_close = np.allclose(found.fill_null(0), wanted.fill_null(0), rtol=1e-9, atol=0)
    return all_close and found.is_null().equals(wanted.is_null())


def _columns(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _iter_rows(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row: Sequence) -> tuple:
    return tuple(
        f"{value + 0:.7g}" if isinstance(value, float) else repr(value) for value in row
    )


def _values_match(found, wanted) -> bool:
    if found == wanted:
        return True
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return False
