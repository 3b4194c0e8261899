"""Train an overdue classifier on sparse one-hot tag and profile features of any cardinality."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    lit,
    size,
    transform,
)

from duecast.features.segments import DIMENSIONS
from duecast.functions.repayment import is_overdue
from duecast.operators.encoding import build_indicator_names
from duecast.operators.joins import Lookup, salted_join
from duecast.operators.snapshots import get_latest_profiles, get_latest_tag_lists
from duecast.sources.book import TEST, TRAIN, LoanBook
from duecast.sources.folders import check_job_fingerprint, checkpoint_frame, run_once
from duecast.sources.models import ModelStore
from duecast.trees.boosting import Learner, fit_boosted_models
from duecast.trees.dataset import TrainingSet
from duecast.trees.objectives import BinaryLogLoss
from duecast.trees.scoring import sparse_raw_scores
from duecast.trees.settings import TreeSettings
from duecast.trees.sparse import SparseFeatures

MODEL_NAME = "overdue_by_tags"
SPARSE_SETTINGS = TreeSettings(
    iterations=20,
    learning_rate=0.2,
    max_depth=3,
    min_leaf_rows=20,
    min_leaf_hessian=0.0,
    min_gain=1e-9,
)


def fit_and_score(
    book: LoanBook, output_dir: str, settings: TreeSettings = SPARSE_SETTINGS
) -> DataFrame:
    """Fit the model and return each loan's raw ``score`` and overdue ``probability``.

    The vocabulary consists of the feature names present in the training loans. ``width`` is the vocabulary size and
    ``held_features`` is the loan's number of active features. The encoded loans and vocabulary, each completed
    iteration, and the model are checkpointed in ``output_dir``; a rerun resumes from the latest checkpoint. Unless
    the training data contains both classes, no model is fitted and scores are null.
    """
    spark = book.spark
    check_job_fingerprint(
        spark, output_dir, f"{book.folder} with {replace(settings, schedules={})}"
    )
    encoded_dir = run_once(
        spark, f"{output_dir}/encoded", lambda attempt_dir: _encode(book, attempt_dir)
    )
    loans = spark.read.parquet(f"{encoded_dir}/loans")
    sparse = SparseFeatures(Lookup.of(spark.read.parquet(f"{encoded_dir}/vocabulary")))
    train_df = loans.where(col("cohort") == TRAIN)

    def fit_and_save(attempt_dir: str) -> None:
        with TrainingSet(train_df, [], "overdue", sparse=sparse) as dataset:
            learner = Learner(MODEL_NAME, BinaryLogLoss(), settings, validation={})
            [result] = fit_boosted_models(
                dataset, [learner], journal=f"{output_dir}/journal"
            )
        ModelStore(spark, attempt_dir).save([result.model], result.history)
        sparse.vocabulary.rows.write.parquet(f"{attempt_dir}/vocabulary.parquet")

    score = lit(None).cast("double")
    if train_df.select("overdue").distinct().count() == 2:
        [model] = ModelStore(
            spark, run_once(spark, f"{output_dir}/model", fit_and_save)
        ).load(MODEL_NAME)
        score = sparse_raw_scores(loans, model, "names")[0]
    return loans.select(
        "cohort",
        "listing_id",
        lit(sparse.vocabulary.rows.count()).cast("bigint").alias("width"),
        size(sparse.column).alias("held_features"),
        score.alias("score"),
    ).withColumn("probability", 1 / (1 + exp(-col("score"))))


def get_active_features(book: LoanBook) -> DataFrame:
    """Return (user_id, cohort, names) with each borrower's one-hot profile features and ``tag_``-prefixed tags."""
    profiles = get_latest_profiles(book.profiles).select("user_id", *DIMENSIONS)
    tags = get_latest_tag_lists(book.tag_lists).select("user_id", "tags")
    borrowers = (
        book.borrowers(TRAIN, TEST)
        .join(profiles, "user_id", "left")
        .join(tags, "user_id", "left")
    )
    tag_names = transform(
        coalesce("tags", array()), lambda tag: concat(lit("tag_"), tag)
    )
    return borrowers.select(
        "user_id",
        "cohort",
        array_union(build_indicator_names(DIMENSIONS), tag_names).alias("names"),
    )


def _encode(book: LoanBook, output_dir: str) -> None:
    """Encode feature names once per borrower, join them to the loans and write the result."""
    borrowers = checkpoint_frame(get_active_features(book))
    join_keys = ["user_id", "cohort"]
    sparse = SparseFeatures.learn(
        borrowers.where(col("cohort") == TRAIN), "names", f"{output_dir}/vocabulary"
    )
    loans = book.loans(TRAIN, TEST).select(
        *join_keys, "listing_id", is_overdue().alias("overdue")
    )
    salted_join(
        loans, sparse.attach_to(borrowers, join_keys, "names"), join_keys
    ).write.parquet(f"{output_dir}/loans")
