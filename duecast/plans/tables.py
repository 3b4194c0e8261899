"""Source table maintenance: ingestion, latest snapshots, labels and data quality reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from duecast.features.histories import serialize_histories, add_history_features
from duecast.features.repayments import add_repayment_flags
from duecast.functions.repayment import days_early, window_days
from duecast.jobs.ingest import merge_deliveries, get_or_create_log, ingest_deliveries
from duecast.operators.quality import check_requested_days, compute_source_coverage
from duecast.operators.snapshots import (
    PROFILE_COLUMNS,
    get_latest_profiles,
    get_latest_tag_lists,
)
from duecast.sources.book import TEST, TRAIN, LoanBook
from duecast.sources.deliveries import LOG_SCHEMA
from duecast.sources.folders import new_output_path, store

USER_TABLES = ("user_info", "user_taglist", "user_behavior_logs", "user_repay_logs")


def ingest_repay_log_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return every delivered log line with its status. Valid lines are parsed and invalid lines are quarantined."""
    deliveries = ingest_deliveries(
        LoanBook(spark, folder).delivered_lines,
        output or new_output_path(spark, "lines"),
    )
    return reduce(DataFrame.union, deliveries.values()).select(
        "line_id", "file_name", "status", *LOG_SCHEMA.names
    )


def merge_repay_log_deliveries(
    spark: SparkSession, folder: str, output: str | None = None, compact: bool = False
) -> DataFrame:
    """Upsert the lines delivered since the last merge into the stored repayment log, and return the updated log.

    If ``output`` is the book's ``repay_log`` folder, all subsequent features and merges use that log. A merge writes
    only changed rows. ``compact`` rewrites the log in full, which is worthwhile before jobs that scan all of it.
    """
    book = LoanBook(spark, folder)
    output = output or (
        book.log_folder if book.has_stored_log else new_output_path(spark, "log")
    )
    return merge_deliveries(
        get_or_create_log(book.original_instalments, output),
        book.delivered_lines,
        compact,
    )


def latest_user_profile(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each user's latest profile to a table and return it."""
    profiles = get_latest_profiles(LoanBook(spark, folder).profiles).select(
        "user_id", *PROFILE_COLUMNS, "insertdate"
    )
    return store(profiles, output or new_output_path(spark, "profiles"))


def latest_user_tags(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each user's latest tag list, as both a string and an array, to a table and return it."""
    tag_lists = get_latest_tag_lists(LoanBook(spark, folder).tag_lists)
    tag_lists = tag_lists.select(
        "user_id", "insertdate", "taglist", "tags", size("tags").alias("user_tag_len")
    )
    return store(tag_lists, output or new_output_path(spark, "tags"))


def clean_repay_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repayment log with a repaid flag and the number of days paid early."""
    return add_repayment_flags(LoanBook(spark, folder).instalments)


def label_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training loan's parsed outcome and class label: 0 to 31 days early, or overdue."""
    return LoanBook(spark, folder).labelled_loans.select(
        "listing_id",
        "user_id",
        "repay_date",
        "repay_amt",
        col("repay_date").isNotNull().cast("int").alias("is_repay"),
        days_early().alias("repay_gap"),
        "label",
        window_days().alias("window_days"),
    )


def cohort_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report row counts and borrower coverage for each cohort and user table."""
    book = LoanBook(spark, folder)
    cohorts = {TRAIN: book.train_loans, TEST: book.test_loans}
    return compute_source_coverage(
        cohorts, {name: book.table(name) for name in USER_TABLES}
    )


def check_submission_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each loan's requested days are exactly those from its deal date through its due date."""
    book = LoanBook(spark, folder)
    return check_requested_days(book.requested_days, book.test_loans)


def packed_user_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each user's due dates and action counts to delimited strings, and add features parsed from them."""
    book = LoanBook(spark, folder)
    return add_history_features(serialize_histories(book.instalments, book.actions))
