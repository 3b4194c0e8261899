"""Helpers for building small loan book datasets from explicit rows in tests."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from duecast.sources.schemas import RAW_TRAIN_LOANS_SCHEMA, TABLE_SCHEMAS


def write_book(book_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write a loan book with the given rows and return its path. Unspecified tables are written empty."""
    for name in TABLE_SCHEMAS:
        append_rows(str(book_dir), name, tables.get(name, []))
    return str(book_dir)


def copy_book(source_dir: str, target_dir: Path) -> str:
    """Copy a loan book whose tables are directories, so that files can be appended to the copy."""
    return str(shutil.copytree(source_dir, target_dir))


def append_rows(book_dir: str, table_name: str, rows: Sequence[tuple]) -> None:
    """Append rows to a table as a new Parquet file. Missing trailing columns are filled with nulls."""
    schema = to_arrow_schema(
        RAW_TRAIN_LOANS_SCHEMA
        if table_name == "train_loans"
        else TABLE_SCHEMAS[table_name]
    )
    table_dir = Path(book_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
