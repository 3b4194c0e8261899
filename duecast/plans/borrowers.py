"""Borrower feature queries, both for individual feature groups and for the joined wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duecast.features import activity, repayments, segments, tags
from duecast.features.listings import with_terms
from duecast.functions.parsing import GENDER_TRANSLATIONS
from duecast.jobs.extract import (
    OUTCOME,
    extract_features,
    publish_tag_rates,
    read_tag_rates,
)
from duecast.operators.joins import Lookup
from duecast.operators.snapshots import get_latest_snapshots, get_latest_profiles
from duecast.sources.book import TEST, TRAIN, LoanBook
from duecast.sources.folders import new_output_path, checkpoint_frame

_NON_FEATURE_COLUMNS = (
    "cohort",
    "auditing_date",
    "due_date",
    "repay_date",
    "repay_amt",
    "label",
)


def segment_repay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return statistics on days paid early and the repayment rate for each gender, age and province."""
    book = LoanBook(spark, folder)
    return segments.segment_stats(book.instalments, get_latest_profiles(book.profiles))


def gender_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training borrower's one-hot encoded gender and that gender's repayment statistics."""
    one_hot_columns = [
        col("gender").eqNullSafe(gender).cast("int").alias(f"gender_{gender}")
        for gender in GENDER_TRANSLATIONS.values()
    ]
    features = _build_segment_features(LoanBook(spark, folder), "gender")
    return features.select(
        "user_id",
        "gender",
        *one_hot_columns,
        *segments.segment_feature_names("gender").values(),
    )


def age_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return repayment statistics and ranks for each training borrower's age segment."""
    return _build_segment_features(LoanBook(spark, folder), "age")


def province_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return repayment statistics and ranks for each training borrower's ID card and phone provinces."""
    return _build_segment_features(
        LoanBook(spark, folder), "id_province", "cell_province"
    )


def profile_update_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training borrower's profile update count and frequency."""
    book = LoanBook(spark, folder)
    return _filter_to_train_borrowers(
        book, activity.profile_updates(get_latest_snapshots(book.profiles, []))
    )


def behavior_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training borrower's action counts and most and least frequent action types."""
    book = LoanBook(spark, folder)
    return _filter_to_train_borrowers(
        book, activity.action_features(activity.action_counts(book.actions))
    )


def repay_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training borrower's instalment count, frequency, repayment rate and exact quartiles."""
    book = LoanBook(spark, folder)
    return repayments.aggregate_repay_history(
        book.instalments, book.train_loans.select("user_id").distinct()
    )


def repay_extra_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the additional per-user repayment log aggregates used by the final models."""
    return repayments.aggregate_repay_totals(LoanBook(spark, folder).instalments)


def listing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training loan's terms and two features derived from them."""
    book = LoanBook(spark, folder)
    return with_terms(book.train_loans.select("listing_id"), book.listings)


def hot_and_cold_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent (hot) and 100 least frequent (cold) tags in each cohort."""
    return tags.extreme_tags(_get_borrower_tags(LoanBook(spark, folder), TRAIN, TEST))


def tag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Count each training borrower's hot and cold tags."""
    return tags.tag_popularity(_get_borrower_tags(LoanBook(spark, folder), TRAIN)).drop(
        "cohort"
    )


def tag_substring_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hot and cold tags that occur as substrings of each training borrower's tag list."""
    hits = tags.tag_popularity(
        _get_borrower_tags(LoanBook(spark, folder), TRAIN), by_substring=True
    )
    return hits.drop("cohort", "user_tag_count", "user_tag_len")


def tag_repay_rates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each tag's borrower count and mean repayment rate, and publish the rates as a JSON lookup."""
    book = LoanBook(spark, folder)
    output = output or new_output_path(spark, "tag-rates")
    rates = checkpoint_frame(
        tags.tag_rates(
            _get_borrower_tags(book, TRAIN),
            repayments.aggregate_repay_summary(book.instalments),
        )
    )
    publish_tag_rates(rates, output)
    return rates.select("tag", "holders").join(read_tag_rates(spark, output), "tag")


def tag_rate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, min, max and median repayment rate across each training borrower's tags."""
    book = LoanBook(spark, folder)
    borrower_tags = _get_borrower_tags(book, TRAIN)
    rates = tags.tag_rates(
        borrower_tags, repayments.aggregate_repay_summary(book.instalments)
    )
    return tags.tag_rate_summary(borrower_tags, Lookup.of(rates)).drop("cohort")


def extract_train_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return one wide row per training loan with all feature groups, one-hot feature names and the outcome."""
    wide_df = extract_features(
        LoanBook(spark, folder), output or new_output_path(spark, "features"), [TRAIN]
    )
    return wide_df.drop(*_NON_FEATURE_COLUMNS)


def extract_test_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return one wide row per test loan, using tag rates and a one-hot vocabulary fitted on the training set."""
    wide_df = extract_features(
        LoanBook(spark, folder), output or new_output_path(spark, "features"), [TEST]
    )
    return wide_df.drop(*_NON_FEATURE_COLUMNS, *OUTCOME)


def _build_segment_features(book: LoanBook, *dimensions: str) -> DataFrame:
    profiles = get_latest_profiles(book.profiles)
    features = segments.build_segment_features(
        book.borrowers(TRAIN), profiles, book.instalments, dimensions
    )
    feature_names = [
        name
        for dimension in dimensions
        for name in segments.segment_feature_names(dimension).values()
    ]
    return features.select("user_id", *dimensions, *feature_names)


def _filter_to_train_borrowers(book: LoanBook, users: DataFrame) -> DataFrame:
    return users.join(
        book.train_loans.select("user_id").distinct(), "user_id", "left_semi"
    )


def _get_borrower_tags(book: LoanBook, *cohorts: str) -> DataFrame:
    return tags.borrower_tags(book.borrowers(*cohorts), book.tag_lists)
