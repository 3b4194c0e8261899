"""Training data preparation: model inputs, encodings, bins, weights, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from duecast.features.inputs import MODEL_INPUTS, with_model_inputs
from duecast.features.segments import DIMENSIONS
from duecast.functions.repayment import cash_flow_dates, relevance
from duecast.jobs.split import SEED, split_loans
from duecast.jobs.train import CATEGORICAL_COLUMNS
from duecast.operators import encoding, sampling
from duecast.operators.cash import day_grid
from duecast.operators.joins import salted_join
from duecast.operators.quality import profile_feature_nulls
from duecast.operators.snapshots import get_latest_profiles, get_latest_raw_profiles
from duecast.sources.book import TEST, TRAIN, LoanBook
from duecast.sources.folders import new_output_path, checkpoint_frame
from duecast.trees import binning

NUM_FOLDS = 5
LOCATION_COLUMNS = ("id_province", "cell_province", "id_city")


def model_input_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return every loan with its label (null for test loans) and the nine model inputs."""
    book = LoanBook(spark, folder)
    loans = book.loans(TRAIN, TEST).select(
        "cohort", "listing_id", "user_id", "label", "due_amt"
    )
    return with_model_inputs(book, loans).select(
        "cohort", "listing_id", "label", *MODEL_INPUTS
    )


def feature_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report the null count and value range of each model input per cohort."""
    return profile_feature_nulls(
        model_input_matrix(spark, folder), [TRAIN, TEST], MODEL_INPUTS
    )


def feature_quantile_bins(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit quantile bins for each input on the training set, save them, and count each cohort's loans per bin."""
    output = output or new_output_path(spark, "bins")
    loans = checkpoint_frame(model_input_matrix(spark, folder))
    train_loans = loans.where(col("cohort") == TRAIN)
    binning.save_bins(
        spark,
        binning.fit_bins(train_loans, MODEL_INPUTS, "listing_id", train_loans.count()),
        output,
    )
    count_conditions = {
        f"{cohort}_count": col("cohort") == cohort for cohort in (TRAIN, TEST)
    }
    return binning.count_rows_per_bin(
        loans, binning.load_bins(spark, output), count_conditions
    )


def encode_profile_labels(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Label-encode gender, province and city in alphabetical order, then decode them with the saved encoder."""
    profiles = get_latest_raw_profiles(LoanBook(spark, folder).profiles).select(
        "user_id", *CATEGORICAL_COLUMNS
    )
    encoder = encoding.CategoryEncoder.learn(
        profiles, CATEGORICAL_COLUMNS, output or new_output_path(spark, "codes")
    )
    decoded = encoder.decode(
        encoder.encode(profiles, CATEGORICAL_COLUMNS).drop(*CATEGORICAL_COLUMNS),
        CATEGORICAL_COLUMNS,
    )
    return decoded.select(
        "user_id",
        *[f"{column}_code" for column in CATEGORICAL_COLUMNS],
        *CATEGORICAL_COLUMNS,
    )


def encode_test_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the test loans' locations with an encoder fitted on the training set, and count unseen values per loan."""
    book = LoanBook(spark, folder)
    profiles = get_latest_raw_profiles(book.profiles).select(
        "user_id", *LOCATION_COLUMNS
    )
    encoder = encoding.CategoryEncoder.learn(
        profiles.join(book.borrowers(TRAIN), "user_id", "left_semi"), LOCATION_COLUMNS
    )
    loans = encoder.encode(
        salted_join(
            book.test_loans.select("listing_id", "user_id"), profiles, ["user_id"]
        ),
        LOCATION_COLUMNS,
    )
    unseen_count = sum(
        (col(column).isNotNull() & col(f"{column}_code").isNull()).cast("int")
        for column in LOCATION_COLUMNS
    )
    return loans.select(
        "listing_id",
        *[f"{column}_code" for column in LOCATION_COLUMNS],
        unseen_count.alias("unseen_values"),
    )


def one_hot_profiles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """One-hot encode both cohorts' borrower profiles in sparse form, with a saved vocabulary fitted on the training set."""
    book = LoanBook(spark, folder)
    borrowers = book.borrowers(TRAIN, TEST).join(
        get_latest_profiles(book.profiles), "user_id", "left"
    )
    borrowers = borrowers.withColumn(
        "names", encoding.build_indicator_names(DIMENSIONS)
    )
    train_borrowers = borrowers.where(col("cohort") == TRAIN)
    vocabulary = encoding.fit_vocabulary(
        train_borrowers, "names", output or new_output_path(spark, "vocabulary")
    )
    return encoding.one_hot_encode(
        borrowers, ["cohort", "user_id"], "names", vocabulary
    )


def split_train_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Hold out a random 1% of the labelled loans for validation, and add each loan's number of forecast days."""
    loans = split_loans(
        LoanBook(spark, folder).loans(TRAIN), output or new_output_path(spark, "split")
    )
    grid_days = size(cash_flow_dates(with_deal_day=False))
    return loans.select(
        "listing_id", "user_id", "label", "subset", grid_days.alias("grid_days")
    )


def loan_day_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per labelled loan and day, from the day after the deal date through the due date."""
    grid = day_grid(LoanBook(spark, folder).train_loans, with_deal_day=False)
    return grid.select("listing_id", "repay_date", "days_early")


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan's balanced class weight, both unscaled and multiplied by the due amount."""
    loans = sampling.with_class_weights(LoanBook(spark, folder).labelled_loans, "label")
    weight = col("class_weight") * col("due_amt")
    return loans.select("listing_id", "label", "class_weight", weight.alias("weight"))


def assign_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign training loans to five cross-validation folds: plain, stratified by label, and grouped by borrower."""
    loans = LoanBook(spark, folder).labelled_loans.select(
        "listing_id", "user_id", "label"
    )
    loans = checkpoint_frame(
        sampling.with_group_folds(loans, "user_id", NUM_FOLDS, SEED, name="group_fold")
    )
    loans = sampling.with_folds(loans, "listing_id", NUM_FOLDS, SEED, name="plain_fold")
    loans = sampling.with_folds(
        loans, "listing_id", NUM_FOLDS, SEED, strata=["label"], name="stratified_fold"
    )
    return loans.select(
        "listing_id", "user_id", "label", "plain_fold", "stratified_fold", "group_fold"
    )


def ranking_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Arrange training loans into contiguous ranking groups, one per deal date, with relevance labels."""
    loans = LoanBook(spark, folder).labelled_loans.select(
        "listing_id", "auditing_date", relevance().alias("relevance")
    )
    grouped_loans = sampling.with_group_layout(loans, "auditing_date", "listing_id")
    return grouped_loans.select(
        "listing_id", "group_id", "row_index", "group_start", "group_size", "relevance"
    )
