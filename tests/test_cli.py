from __future__ import annotations

import pytest

from duecast import cli
from duecast.plans.tables import label_loans
from tests.comparing import assert_same_rows


def test_run_writes_plan_result_to_parquet(spark, odd_book, tmp_path):
    cli.main(["run", "label_loans", odd_book, "--parquet", f"{tmp_path}/labels"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/labels"), label_loans(spark, odd_book)
    )


def test_run_rejects_output_option_for_read_only_plan(odd_book, tmp_path):
    with pytest.raises(SystemExit, match="writes nothing"):
        cli.main(["run", "label_loans", odd_book, "--output", str(tmp_path)])
