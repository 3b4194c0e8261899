"""Score the test loans with the saved models and convert the scores into daily cash flow forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    explode,
    lit,
    posexplode_outer,
    transform,
)

from duecast.features.inputs import with_model_inputs
from duecast.functions.arrays import array_argmax
from duecast.functions.repayment import OVERDUE_CLASS, class_to_repay_date
from duecast.jobs.forecast import score_file, with_probabilities, write_forecast
from duecast.jobs.train import ENSEMBLE
from duecast.operators import cash
from duecast.operators.joins import salted_join
from duecast.operators.metrics import SCORE_DECIMALS
from duecast.operators.snapshots import get_latest_ages
from duecast.sources.book import LoanBook
from duecast.sources.folders import new_output_path
from duecast.sources.models import ModelStore
from duecast.trees import scoring
from duecast.trees.model import Model

OVERDUE, DAYS_EARLY = "overdue", "days_early"


def prepare_for_scoring(
    book: LoanBook, loans: DataFrame, *model_names: str
) -> tuple[DataFrame, list[Model]]:
    """Load the named models from the loan book and add the features they require to ``loans``."""
    models = ModelStore(book.spark, book.folder).load(*model_names)
    return with_model_inputs(book, loans, scoring.get_required_features(models)), models


def predict_class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ensemble model's raw score and probability per test loan and class, flagging the top class."""
    loans, [model] = _load_test_loans_and_models(spark, folder, ENSEMBLE[0])
    scored = loans.select(
        "listing_id", scoring.scores_and_predictions(loans, model).alias("both")
    )
    rounded_scores = transform(
        F.slice("both", 1, model.num_class),
        lambda score: F.round(score, SCORE_DECIMALS),
    )
    class_scores = (
        scored.withColumn("compared", rounded_scores)
        .withColumn("top", array_argmax("compared"))
        .withColumn("class_id", explode(lit(list(range(model.num_class)))))
    )
    class_id = col("class_id")
    return class_scores.select(
        "listing_id",
        class_id,
        col("both")[class_id].alias("raw_score"),
        col("both")[class_id + model.num_class].alias("probability"),
        (class_id == col("top")).alias("is_top"),
    )


def ensemble_repay_date(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each test loan's most likely class and repayment date by averaging the two ensemble models."""
    scored = with_probabilities(*_load_test_loans_and_models(spark, folder, *ENSEMBLE))
    return scored.withColumn("predicted_class", array_argmax("probs")).select(
        "listing_id",
        "predicted_class",
        array_max("probs").alias("probability"),
        col("probs")[OVERDUE_CLASS].alias("overdue_probability"),
        class_to_repay_date("predicted_class").alias("predicted_date"),
    )


def predict_leaf_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each test loan's leaf index in every tree of the overdue model."""
    loans, [model] = _load_test_loans_and_models(spark, folder, OVERDUE)
    raw_score = F.round(scoring.raw_scores(loans, model)[0], SCORE_DECIMALS)
    return loans.select(
        "listing_id",
        scoring.leaf_indexes(loans, model).alias("leaves"),
        raw_score.alias("raw_score"),
    )


def predict_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each test loan's overdue score into exact per-feature SHAP values and the expected value."""
    loans, [model] = _load_test_loans_and_models(spark, folder, OVERDUE)
    contributions = posexplode_outer(scoring.shap_contributions(loans, model)).alias(
        "position", "contribution"
    )
    feature = lit([*model.feature_names, "expected_value"])[col("position")]
    return loans.select("listing_id", contributions).select(
        "listing_id", feature.alias("feature"), "contribution"
    )


def predict_overdue_from_file(
    spark: SparkSession,
    folder: str,
    path: str,
    output: str | None = None,
    separator: str = "\t",
    header: bool = True,
) -> DataFrame:
    """Predict overdue probabilities for loans in a delimited file, using the full model and its first ten iterations."""
    [model] = ModelStore(spark, folder).load(OVERDUE)
    models = {"p_overdue": model, "p_overdue_first_10": model.through(10)}
    scored = score_file(
        spark,
        path,
        models,
        output or new_output_path(spark, "overdue"),
        separator=separator,
        header=header,
    )
    return scored.select(
        "listing_id", (1 - col("p_overdue")).alias("p_repaid"), *models
    )


def forecast_submission(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Forecast the repayment amount for each requested loan and day, and write the submission CSV."""
    loans, models = _load_test_loans_and_models(spark, folder, *ENSEMBLE)
    requested_days = LoanBook(spark, folder).requested_days
    return write_forecast(
        loans, requested_days, models, output or new_output_path(spark, "forecast")
    ).drop("days_early")


def portfolio_daily_cash(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the total daily cash flow across all test loans."""
    return cash.portfolio_cash(
        cash.daily_forecast(
            with_probabilities(*_load_test_loans_and_models(spark, folder, *ENSEMBLE))
        )
    )


def roll_forecast_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a rolling start-of-day forecast of the remaining cash flow from open training loans with actuals."""
    book = LoanBook(spark, folder)
    return cash.rolling_cash(
        with_probabilities(*prepare_for_scoring(book, book.train_loans, *ENSEMBLE))
    )


def baseline_daily_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily cash flow per test loan without a model, using training loans with the same borrower age."""
    book = LoanBook(spark, folder)
    forecast = cash.daily_forecast(
        with_age_baseline(book, book.test_loans, book.labelled_loans)
    )
    return forecast.select("listing_id", "repay_date", "probability", "repay_amt")


def with_age_baseline(
    book: LoanBook, loans: DataFrame, labelled_loans: DataFrame
) -> DataFrame:
    """Add a ``probs`` column holding the class distribution of the ``labelled_loans`` with the same borrower age."""
    ages = get_latest_ages(book.profiles)
    labels_with_age = salted_join(
        labelled_loans.select("listing_id", "user_id", "label"), ages, ["user_id"]
    )
    return cash.with_peer_shares(
        salted_join(loans, ages, ["user_id"]), labels_with_age, "age"
    )


def _load_test_loans_and_models(
    spark: SparkSession, folder: str, *model_names: str
) -> tuple[DataFrame, list[Model]]:
    book = LoanBook(spark, folder)
    return prepare_for_scoring(book, book.test_loans, *model_names)
