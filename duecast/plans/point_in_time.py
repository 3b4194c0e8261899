"""Point-in-time features, computed as of each deal date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duecast.features import point_in_time
from duecast.operators.snapshots import get_latest_profiles
from duecast.sources.book import TEST, TRAIN, LoanBook

_DEAL_KEYS = ("user_id", "auditing_date")


def as_of_repay_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute features for each loan from the borrower's repayment history before the deal date."""
    book = LoanBook(spark, folder)
    return point_in_time.repay_features_at_deal(
        _get_all_deals(book), book.instalments
    ).drop(*_DEAL_KEYS)


def as_of_behavior_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the borrower's actions before each loan's deal date."""
    book = LoanBook(spark, folder)
    return point_in_time.action_counts_at_deal(_get_all_deals(book), book.actions).drop(
        *_DEAL_KEYS
    )


def as_of_segment_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute repayment rates for each training loan's gender, age and province segments before the deal date."""
    book = LoanBook(spark, folder)
    deals = book.train_loans.select("listing_id", *_DEAL_KEYS)
    return point_in_time.segment_rates_at_deal(
        deals, get_latest_profiles(book.profiles), book.instalments
    ).drop(*_DEAL_KEYS)


def as_of_tag_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the repayment rate per tag as of the start of each deal month."""
    book = LoanBook(spark, folder)
    return point_in_time.tag_rates_by_month(
        book.train_loans, book.tag_lists, book.instalments
    )


def _get_all_deals(book: LoanBook) -> DataFrame:
    return book.loans(TRAIN, TEST).select("cohort", "listing_id", *_DEAL_KEYS)
