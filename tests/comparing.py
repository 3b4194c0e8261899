"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from duecast.sources.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query with the loan book's tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    # Sort by non-float columns first so that rounding errors cannot misalign the rows.
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row)
            if a != b and not _is_close(a, b, tolerance)
        }
        assert (
            not mismatches
        ), f"{mismatches} in the row starting {dict(zip(columns[:4], actual_row))}"


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    rows = zip(*[table[name].to_pylist() for name in columns])
    return sorted(
        rows, key=lambda row: [(0, 0) if value is None else (1, value) for value in row]
    )


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            x == y or _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    return (
        isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    )
