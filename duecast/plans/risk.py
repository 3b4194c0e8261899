"""Overdue risk models based on high-cardinality categorical borrower features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duecast.functions.repayment import is_overdue
from duecast.jobs.sparse_model import SPARSE_SETTINGS, fit_and_score
from duecast.operators.joins import salted_join
from duecast.operators.snapshots import get_latest_profiles
from duecast.plans.training_data import LOCATION_COLUMNS
from duecast.sources.book import TEST, TRAIN, LoanBook
from duecast.sources.folders import new_output_path, checkpoint_frame
from duecast.trees.category_tree import CategoryTree
from duecast.trees.settings import TreeSettings

RISK_CATEGORIES = ("age", *LOCATION_COLUMNS)


def assign_risk_segments(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    categorical_columns: Sequence[str] = RISK_CATEGORIES,
    max_depth: int = 3,
    min_loans: int = 20,
) -> DataFrame:
    """Assign each loan a risk segment, with the segment's training loan count and overdue rate.

    Segments are the leaves of a decision tree with set-based splits on the profile's ``categorical_columns``. Values
    unseen in a node's training loans go to the higher-risk child. The tree is saved and reloaded before it is applied.
    """
    book = LoanBook(spark, folder)
    output = output or new_output_path(spark, "segments")
    loans = book.loans(TRAIN, TEST).select("cohort", "listing_id", "user_id", "label")
    loans = checkpoint_frame(
        salted_join(
            loans,
            get_latest_profiles(book.profiles).select("user_id", *categorical_columns),
            ["user_id"],
        )
    )
    CategoryTree.fit(
        loans.where(col("cohort") == TRAIN),
        categorical_columns,
        is_overdue(),
        max_depth,
        min_loans,
    ).save(output)
    segmented_loans = CategoryTree.load(spark, output).place(loans, "segment")
    segment_stats = col("segment_rows").alias("segment_loans"), col(
        "segment_mean"
    ).alias("overdue_rate")
    return segmented_loans.select("cohort", "listing_id", "segment", *segment_stats)


def fit_sparse_tag_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: TreeSettings = SPARSE_SETTINGS,
) -> DataFrame:
    """Fit a model with one feature per tag and profile value, and return each loan's overdue probability.

    Rerunning with the same ``output`` resumes the previous run.
    """
    return fit_and_score(
        LoanBook(spark, folder),
        output or new_output_path(spark, "sparse-model"),
        settings,
    )
