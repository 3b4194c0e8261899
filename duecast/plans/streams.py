"""Streaming plans that process all available loan book data and stop. Reusing ``output`` resumes from the last run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duecast.features.inputs import build_user_inputs
from duecast.jobs.train import ENSEMBLE
from duecast.sources.book import LoanBook
from duecast.sources.folders import new_output_path
from duecast.sources.models import ModelStore
from duecast.streaming import cash, users


def stream_behavior_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each user's action counts and most and least frequent action types."""
    actions = LoanBook(spark, folder).stream("user_behavior_logs")
    return users.live_action_features(
        actions, output or new_output_path(spark, "stream")
    ).catch_up()


def stream_latest_profile(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each user's latest profile and snapshot count."""
    snapshots = LoanBook(spark, folder).stream("user_info")
    return users.live_profiles(
        snapshots, output or new_output_path(spark, "stream")
    ).catch_up()


def stream_tag_holders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count users per tag, based on each user's latest tag list."""
    tag_lists = LoanBook(spark, folder).stream("user_taglist")
    return (
        users.live_tag_holders(tag_lists, output or new_output_path(spark, "stream"))
        .catch_up()
        .where(col("holders") > 0)
    )


def stream_repay_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each user's repayment history and frequency features."""
    instalments = LoanBook(spark, folder).stream("user_repay_logs")
    features = users.live_repay_features(
        instalments, output or new_output_path(spark, "stream")
    ).catch_up()
    statistics = ("count", "ratio", "freq", "interval_max", "gap_mean")
    return features.select(
        "user_id", *[f"user_repay_{statistic}" for statistic in statistics]
    )


def stream_daily_cash_received(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the actual cash received per day, deduplicating redelivered rows."""
    instalments = LoanBook(spark, folder).stream("user_repay_logs")
    return cash.live_cash_received(
        instalments, output or new_output_path(spark, "stream")
    ).catch_up()


def stream_loan_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Forecast the daily cash flow of every test loan received so far."""
    book = LoanBook(spark, folder)
    models = ModelStore(spark, folder).load(*ENSEMBLE)
    output = output or new_output_path(spark, "stream")
    return cash.live_forecast(
        book.stream("test_loans"),
        book.listings,
        build_user_inputs(book),
        models,
        output,
    ).catch_up()
