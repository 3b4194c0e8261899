"""The nine input features of the compact models: a subset of the wide feature table that is cheap to compute."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duecast.features.repayments import aggregate_repay_summary
from duecast.functions.aggregates import row_count
from duecast.operators.joins import salted_join
from duecast.operators.snapshots import get_latest_ages
from duecast.sources.book import LoanBook

MODEL_INPUTS = (
    "due_amt",
    "term",
    "rate",
    "principal",
    "user_repay_count",
    "user_repay_ratio",
    "user_repay_gap_mean",
    "age",
    "user_beha_count",
)


def build_user_inputs(
    book: LoanBook, required_inputs: Collection[str] = MODEL_INPUTS
) -> list[DataFrame]:
    """Build the per-user input tables. Profiles and actions are read only if ``required_inputs`` depends on them."""
    tables = [aggregate_repay_summary(book.instalments)]
    if "age" in required_inputs:
        tables.append(get_latest_ages(book.profiles))
    if "user_beha_count" in required_inputs:
        tables.append(
            book.actions.groupBy("user_id").agg(row_count().alias("user_beha_count"))
        )
    return tables


def join_model_inputs(
    loans: DataFrame, listings: DataFrame, user_tables: Sequence[DataFrame]
) -> DataFrame:
    """Left join listing terms and ``build_user_inputs`` tables to the loans, casting the model inputs to double."""
    joined = salted_join(
        loans.join(listings, "listing_id", "left"),
        user_tables,
        ["user_id"],
        sized_by=loans,
    )
    return joined.withColumns(
        {
            name: col(name).cast("double")
            for name in joined.columns
            if name in MODEL_INPUTS
        }
    )


def with_model_inputs(
    book: LoanBook, loans: DataFrame, required_inputs: Collection[str] = MODEL_INPUTS
) -> DataFrame:
    return join_model_inputs(
        loans, book.listings, build_user_inputs(book, required_inputs)
    )
