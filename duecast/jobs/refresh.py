"""Incrementally update the stored repayment log, borrower aggregates and daily forecast from new deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from duecast.features.inputs import join_model_inputs, build_user_inputs
from duecast.features.repayments import (
    REPAY_COUNTERS,
    repay_summary_from_counters,
    repay_counter_columns,
)
from duecast.functions.repayment import normalize_amount
from duecast.jobs.forecast import with_probabilities
from duecast.jobs.ingest import merge_deliveries, get_or_create_log
from duecast.operators.cash import daily_forecast
from duecast.operators.joins import salted_join
from duecast.sources.book import LoanBook
from duecast.sources.deliveries import INSTALMENT_KEYS
from duecast.sources.folders import checkpoint_frame
from duecast.sources.schemas import DATE, ID, NUMBER, build_schema
from duecast.sources.versioned import VersionedTable
from duecast.trees.model import Model

REPAY_SUMMARY_COLUMNS = ["user_repay_count", "user_repay_ratio", "user_repay_gap_mean"]
# ``marks`` is a per-borrower change counter: delivered rows plus original rows that were replaced.
_SUM_COLUMNS = [*REPAY_COUNTERS, "marks"]
_INPUTS_SCHEMA = build_schema(
    user_id=ID, age=NUMBER, user_beha_count=NUMBER, **dict.fromkeys(_SUM_COLUMNS, ID)
)
_FORECAST_SCHEMA = build_schema(listing_id=ID, repay_date=DATE, repay_amt=NUMBER)


class IncrementalForecast:
    """Maintains versioned tables of the log, test borrower inputs and loan forecasts. Version n reflects delivery n.

    Each borrower's repayment summary is stored as additive counters. A delivery adds its rows and retracts the rows
    it replaces, so only the first run aggregates the full log. Each version is written once, in the table order above,
    so the next run resumes an interrupted one. The test loans and other source tables are assumed not to change after
    the first run.
    """

    def __init__(self, book: LoanBook, models: Sequence[Model], folder: str) -> None:
        self.book, self.models = book, models
        self.log = get_or_create_log(book.original_instalments, f"{folder}/repay_log")
        self.inputs = VersionedTable(
            book.spark, f"{folder}/inputs", _INPUTS_SCHEMA, ["user_id"]
        )
        self.forecast = VersionedTable(
            book.spark, f"{folder}/forecast", _FORECAST_SCHEMA, ["listing_id"]
        )

    def refresh(self) -> None:
        """Merge the lines delivered since the last run, and recompute the forecast for the affected borrowers."""
        merge_deliveries(self.log, self.book.delivered_lines)
        last_version = self.forecast.latest()
        for version in range(
            0 if last_version is None else last_version + 1, self.log.latest() + 1
        ):
            borrowers = self.inputs.commit(
                version,
                self._updated_inputs(version) if version else self._first_inputs(),
            )
            loans = self.book.test_loans.join(borrowers, "user_id", "left_semi")
            loans = join_model_inputs(
                loans, self.book.listings, [_with_repay_summary(borrowers)]
            )
            daily_amounts = daily_forecast(with_probabilities(loans, self.models))
            self.forecast.commit(
                version,
                daily_amounts.withColumn(
                    "repay_amt", normalize_amount(col("repay_amt"))
                ),
            )

    def report(self) -> DataFrame:
        """Return the initial and current forecast amounts per loan and day.

        Each row includes the borrower's current repayment summary and a ``touched`` flag, set if deliveries affected them.
        """
        borrowers = _with_repay_summary(
            self.inputs.read().withColumn("touched", col("marks") > 0)
        )
        loans = salted_join(
            self.book.test_loans.select("listing_id", "user_id"), borrowers, ["user_id"]
        )
        initial_forecast = self.forecast.read(0).withColumnRenamed(
            "repay_amt", "previous_amt"
        )
        comparison = initial_forecast.join(
            self.forecast.read(), ["listing_id", "repay_date"]
        ).join(loans, "listing_id")
        return comparison.select(
            "listing_id",
            "repay_date",
            "touched",
            *REPAY_SUMMARY_COLUMNS,
            "previous_amt",
            "repay_amt",
        )

    def _first_inputs(self) -> DataFrame:
        _, *profile_inputs = build_user_inputs(self.book)
        borrowers = self.book.test_loans.select("user_id").distinct()
        for table in (
            _sum_by_user(_signed_deltas(self.log.read(0), 1, marks=lit(0))),
            *profile_inputs,
        ):
            borrowers = borrowers.join(table, "user_id", "left")
        return borrowers.fillna(0, _SUM_COLUMNS)

    def _updated_inputs(self, delivery_number: int) -> DataFrame:
        """Return updated counters for borrowers who gain or lose a row; a reassigned instalment affects both users."""
        changes = self.log.changes(delivery_number)
        replaced = self.log.read(delivery_number - 1, near=changes).join(
            changes.select(INSTALMENT_KEYS), INSTALMENT_KEYS, "left_semi"
        )
        retractions = _signed_deltas(
            replaced, -1, marks=when(col("line_id").isNull(), 1).otherwise(-1)
        )
        net_deltas = checkpoint_frame(
            _sum_by_user(
                _signed_deltas(changes, 1, marks=lit(1)).union(retractions), "{}_move"
            )
        )
        borrowers = self.inputs.read(delivery_number - 1, near=net_deltas).join(
            net_deltas, "user_id"
        )
        return borrowers.withColumns(
            {name: col(name) + col(f"{name}_move") for name in _SUM_COLUMNS}
        )


def _signed_deltas(instalments: DataFrame, sign: int, marks: Column) -> DataFrame:
    delta_columns = [
        (sign * increment).alias(name)
        for name, increment in repay_counter_columns().items()
    ]
    return instalments.select("user_id", *delta_columns, marks.alias("marks"))


def _sum_by_user(deltas: DataFrame, alias_template: str = "{}") -> DataFrame:
    return deltas.groupBy("user_id").agg(
        *[F.sum(name).alias(alias_template.format(name)) for name in _SUM_COLUMNS]
    )


def _with_repay_summary(borrowers: DataFrame) -> DataFrame:
    return borrowers.withColumns(repay_summary_from_counters()).drop(*_SUM_COLUMNS)
