"""Evaluate the saved models against the actual outcomes of labelled loans."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    posexplode,
    size,
    substring_index,
    when,
)

from duecast.functions.arrays import elementwise_mean, unpivot_values
from duecast.functions.repayment import OVERDUE_CLASS, deal_month, is_overdue, relevance
from duecast.jobs.forecast import score_loans, with_probabilities
from duecast.jobs.train import ENSEMBLE
from duecast.operators import cash, metrics, ranking
from duecast.operators.metrics import SCORE_DECIMALS
from duecast.plans.predictions import (
    DAYS_EARLY,
    OVERDUE,
    prepare_for_scoring,
    with_age_baseline,
)
from duecast.sources.book import LoanBook
from duecast.sources.folders import new_output_path, checkpoint_frame
from duecast.trees import scoring
from duecast.trees.model import Model
from duecast.trees.residuals import compute_gradient_histograms

# Deals on or after this date form the holdout set for out-of-time model comparisons.
LATER_DEALS_START_DATE = datetime.date(2023, 11, 1)
EARLY_STOPPING_PATIENCE = 10


def is_later_deal() -> Column:
    return col("auditing_date") >= lit(LATER_DEALS_START_DATE)


def score_forecast_by_loan(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    loans: DataFrame | None = None,
) -> DataFrame:
    """Compute the squared daily error of the ensemble forecast for each labelled loan.

    ``loans`` defaults to the training loans. Pass other loans with known outcomes, such as a validation set, to
    score those instead.
    """
    book = LoanBook(spark, folder)
    loans, models = prepare_for_scoring(
        book, book.train_loans if loans is None else loans, *ENSEMBLE
    )
    return score_loans(loans, models, output or new_output_path(spark, "score"))


def score_forecast_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Compare both repayment-day models and their ensemble by per-loan MSE and daily cash flow RMSE."""
    book = LoanBook(spark, folder)
    loans = book.train_loans
    return cash.overall_errors(
        _backtest_daily_forecasts(book, loans),
        cash.count_scored_loans(loans),
        ["forecast"],
    )


def score_baseline_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the age baseline, fitted on earlier deals, with the saved models on the same later deals."""
    book = LoanBook(spark, folder)
    earlier_loans, later_loans = (
        book.labelled_loans.where(condition)
        for condition in (~is_later_deal(), is_later_deal())
    )
    forecast = cash.daily_forecast(
        with_age_baseline(book, later_loans, earlier_loans), with_deal_day=False
    )
    baseline = cash.reconcile(forecast, later_loans).withColumn(
        "forecast", lit("baseline")
    )
    loan_count = cash.count_scored_loans(later_loans)
    errors = cash.overall_errors(
        _backtest_daily_forecasts(book, later_loans).unionByName(baseline),
        loan_count,
        ["forecast"],
    )
    return errors.select(
        "forecast", lit(loan_count).cast("bigint").alias("loans"), *errors.columns[1:]
    )


def portfolio_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare forecast and actual daily cash flow for each deal month."""
    scored = with_probabilities(
        *_load_labelled_loans_and_models(spark, folder, *ENSEMBLE)
    ).withColumn("deal_month", deal_month())
    return cash.errors_by_day(cash.replay(scored, ["deal_month"]), ["deal_month"])


def evaluate_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the standard metrics for each saved model's objective."""
    loans, [*day_models, overdue_model, days_early_model] = (
        _load_labelled_loans_and_models(spark, folder, *ENSEMBLE, OVERDUE, DAYS_EARLY)
    )
    scored = loans.select(
        "label",
        *[scoring.predictions(loans, model).alias(model.name) for model in day_models],
        scoring.scores_and_predictions(loans, overdue_model).alias(OVERDUE),
        scoring.prediction(loans, days_early_model).alias(DAYS_EARLY),
    )
    score = col(OVERDUE)[0]
    probability = col(OVERDUE)[1]
    losses = {
        **{
            f"{name}/multi_logloss": metrics.multi_logloss(name, "label")
            for name in ENSEMBLE
        },
        **{
            f"{name}/multi_error": metrics.multi_error(name, "label")
            for name in ENSEMBLE
        },
        f"{OVERDUE}/binary_logloss": metrics.binary_logloss(probability, is_overdue()),
        f"{OVERDUE}/binary_error": metrics.binary_error(probability, is_overdue()),
        f"{DAYS_EARLY}/l2": metrics.squared_error(
            DAYS_EARLY, _target_column(days_early_model)
        ),
    }
    columns = {
        **losses,
        "score": F.round(score, SCORE_DECIMALS),
        "outcome": is_overdue(),
    }
    loan_metrics = checkpoint_frame(scored.withColumns(columns).select(*columns))
    auc = metrics.auc(loan_metrics, "score", "outcome").select(
        lit(f"{OVERDUE}/auc"), "auc", "rows"
    )
    report = metrics.compute_mean_losses(loan_metrics, list(losses)).union(auc)
    return report.select(
        substring_index("metric", "/", 1).alias("model_name"),
        substring_index("metric", "/", -1).alias("metric"),
        "metric_value",
        col("metric").endswith("auc").alias("higher_better"),
        col("rows").alias("loans"),
    )


def overdue_auc_by_month(
    spark: SparkSession, folder: str, custom_metric: Column | None = None
) -> DataFrame:
    """Compute the overdue model's AUC and a custom metric for each deal month.

    ``custom_metric`` is an aliased aggregate over ``probability``, ``overdue`` and ``due_amt``. It defaults to the
    mean absolute error weighted by amount due.
    """
    loans, [model] = _load_labelled_loans_and_models(spark, folder, OVERDUE)
    if custom_metric is None:
        custom_metric = metrics.weighted_absolute_error(
            "probability", "overdue", "due_amt"
        ).alias("amount_error")
    scored = loans.withColumn(
        "both", scoring.scores_and_predictions(loans, model)
    ).select(
        deal_month().alias("deal_month"),
        "due_amt",
        is_overdue().alias("overdue"),
        F.round(col("both")[0], SCORE_DECIMALS).alias("score"),
        col("both")[1].alias("probability"),
    )
    report = metrics.compute_auc_with_metrics(
        checkpoint_frame(scored), "score", "overdue", ["deal_month"], [custom_metric]
    )
    return report.withColumnsRenamed({"rows": "loans", "positives": "overdue_loans"})


def ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the days-early model's NDCG and average precision at k = 1, 5 and 10 for each deal date."""
    loans, [model] = _load_labelled_loans_and_models(spark, folder, DAYS_EARLY)
    score = scoring.prediction(loans, model)
    scored = checkpoint_frame(
        loans.select(
            "auditing_date",
            "listing_id",
            relevance().alias("relevance"),
            score.alias("score"),
        )
    )
    report = ranking.compute_ranking_metrics(
        scored, ["auditing_date"], "score", "relevance", "listing_id", [1, 5, 10]
    )
    return report.withColumnRenamed("rows", "loans")


def metric_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved classifier's log loss per iteration, separately for earlier and later deals."""
    dataset = when(is_later_deal(), "later").otherwise("earlier").alias("dataset")
    return _compute_learning_curves(
        spark, folder, [*ENSEMBLE, OVERDUE], dataset
    ).withColumnRenamed("loss", "log_loss")


def learning_curve_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each ``metric_history`` curve in one row. A final loss above the minimum indicates overfitting."""
    return metrics.summarise_loss_curves(
        metric_history(spark, folder), ["model_name", "dataset"], "log_loss"
    )


def early_stopping_point(spark: SparkSession, folder: str) -> DataFrame:
    """Find each saved model's early stopping iteration, using the current labelled loans as the validation set."""
    curves = _compute_learning_curves(spark, folder, [*ENSEMBLE, OVERDUE, DAYS_EARLY])
    return metrics.find_early_stopping_points(
        curves, "model_name", "loss", EARLY_STOPPING_PATIENCE
    )


def monthly_fold_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and standard deviation of the overdue model's loss across deal months, up to its best iteration."""
    curves = _compute_learning_curves(
        spark, folder, [OVERDUE], deal_month().alias("fold")
    )
    summary = metrics.summarise_folds(curves, "fold", "loss")
    return summary.select(
        "iteration", size("fold_losses").alias("folds"), "loss_mean", "loss_std"
    )


def gradient_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate a repayment-day model's gradients by class, feature and bin to show where more trees would help."""
    loans, [model] = _load_labelled_loans_and_models(spark, folder, ENSEMBLE[0])
    return compute_gradient_histograms(loans, model, "label").withColumnRenamed(
        "rows", "loans"
    )


def _load_labelled_loans_and_models(
    spark: SparkSession, folder: str, *model_names: str
) -> tuple[DataFrame, list[Model]]:
    book = LoanBook(spark, folder)
    return prepare_for_scoring(book, book.labelled_loans, *model_names)


def _backtest_daily_forecasts(book: LoanBook, loans: DataFrame) -> DataFrame:
    """Backtest each saved repayment-day model and their ensemble per loan and day, keyed by the ``forecast`` column."""
    loans, models = prepare_for_scoring(book, loans, *ENSEMBLE)
    scored = loans.withColumns(
        {model.name: scoring.predictions(loans, model) for model in models}
    )
    forecasts = {
        **{name: col(name) for name in ENSEMBLE},
        "ensemble": elementwise_mean(ENSEMBLE),
    }
    return cash.replay(
        scored.select("*", unpivot_values(forecasts, "forecast", "probs")), ["forecast"]
    )


def _target_column(model: Model) -> Column:
    """Return a saved model's target column, which is null for loans the model does not apply to."""
    label = col("label")
    return {OVERDUE: is_overdue(), DAYS_EARLY: when(label < OVERDUE_CLASS, label)}.get(
        model.name, label
    )


def _compute_learning_curves(
    spark: SparkSession, folder: str, model_names: Sequence[str], *group_cols: Column
) -> DataFrame:
    """Compute the loan count and mean loss per model, group and stored iteration in a single scan."""
    loans, models = _load_labelled_loans_and_models(spark, folder, *model_names)
    losses = {
        model.name: scoring.staged_losses(loans, model, _target_column(model))
        for model in models
    }
    group_keys = loans.select(*group_cols).columns
    return (
        loans.select(*group_cols, unpivot_values(losses, "model_name", "losses"))
        .select(
            "model_name", *group_keys, posexplode("losses").alias("position", "loss")
        )
        .groupBy("model_name", *group_keys, (col("position") + 1).alias("iteration"))
        .agg(count("loss").alias("loans"), avg("loss").alias("loss"))
    )
