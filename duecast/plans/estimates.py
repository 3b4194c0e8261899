"""Approximate reports that use sketches to keep aggregation state small regardless of log size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_format,
    explode,
    hll_sketch_estimate,
    lit,
    trunc,
)

from duecast.features.segments import SEGMENT_KEYS, explode_instalments_by_segment
from duecast.functions.packed import distinct_tags
from duecast.functions.repayment import days_early, is_repaid
from duecast.operators import sketches
from duecast.operators.snapshots import get_latest_profiles
from duecast.sources.book import LoanBook


def approx_segment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles of days paid early and of due amounts for each segment's repaid instalments."""
    book = LoanBook(spark, folder)
    repaid_df = book.instalments.where(is_repaid()).select(
        "user_id", days_early().alias("gap"), "due_amt"
    )
    segmented_df = explode_instalments_by_segment(
        repaid_df, get_latest_profiles(book.profiles)
    )
    return sketches.approximate_quartiles(
        segmented_df, SEGMENT_KEYS, ["gap", "due_amt"]
    )


def approx_distinct_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct loan count in the repayment log per user, per due month and overall."""
    instalments = LoanBook(spark, folder).instalments
    user_sketches = sketches.build_hll_sketches(
        instalments, col("user_id"), "listing_id"
    )
    month_sketches = sketches.build_hll_sketches(
        instalments, trunc("due_date", "month"), "listing_id"
    )
    sketches_by_scope = {
        "user": user_sketches.withColumn("key", col("key").cast("string")),
        "month": month_sketches.withColumn("key", date_format("key", "yyyy-MM")),
        "all": sketches.roll_up_sketches(month_sketches, lit("all")),
    }
    return reduce(
        DataFrame.union,
        [df.withColumn("scope", lit(scope)) for scope, df in sketches_by_scope.items()],
    ).select(
        "scope",
        col("key").alias("scope_key"),
        col("rows").alias("log_rows"),
        hll_sketch_estimate("sketch").alias("loans_estimate"),
    )


def approx_hot_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent tags across all snapshots, including historical ones, with estimated counts."""
    snapshot_tags = LoanBook(spark, folder).tag_lists.select(
        explode(distinct_tags()).alias("tag")
    )
    return sketches.find_frequent_items(snapshot_tags, "tag", k=100).toDF(
        "tag", "tag_rank", "rows_estimate"
    )
