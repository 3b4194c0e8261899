"""Check that reports with a SQL equivalent return the same rows as DuckDB on a 1,000-document corpus."""

from __future__ import annotations

import duckdb
import pytest

from duecast.llm import queries, queries_sql
from tests.llm.corpora import assert_rows_equal


@pytest.mark.parametrize(
    "name",
    ["exact_dedup", "substring_dedup", "benchmark_decontamination", "line_dedup"],
)
def test_report_matches_reference_sql(spark, data_root, name):
    corpus_dir = str(data_root / "sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper()))
        result = getattr(queries, name)(spark, corpus_dir)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
