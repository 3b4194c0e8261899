"""Fit small models on the nine input features. Plans hold out the later deals unless stated otherwise."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    format_string,
    lit,
    posexplode_outer,
    transform,
    when,
)

from duecast.features.inputs import MODEL_INPUTS, with_model_inputs
from duecast.functions import clamp
from duecast.functions.arrays import array_sum
from duecast.functions.repayment import (
    CLASS_COUNT,
    OVERDUE_CLASS,
    is_overdue,
    relevance,
)
from duecast.jobs.split import SEED
from duecast.jobs.train import REPAY_DAY_SETTINGS
from duecast.operators.metrics import SCORE_DECIMALS
from duecast.operators.ranking import (
    compute_lambdarank_gradients,
    compute_ranking_metrics,
    with_positions,
)
from duecast.operators.sampling import with_class_weights, with_folds
from duecast.plans.evaluation import is_later_deal
from duecast.plans.predictions import DAYS_EARLY, OVERDUE, prepare_for_scoring
from duecast.plans.training_data import NUM_FOLDS
from duecast.sources.book import LoanBook
from duecast.sources.folders import new_output_path, checkpoint_frame
from duecast.sources.models import ModelStore
from duecast.sources.schemas import create_small_dataframe
from duecast.trees import exact, objectives, scoring
from duecast.trees.boosting import VALIDATION, FitResult, Learner, fit_boosted_models
from duecast.trees.classifier import fit_classifier
from duecast.trees.dataset import TrainingSet, holdout_part
from duecast.trees.forest import fit_forests
from duecast.trees.model import Model
from duecast.trees.residuals import refit
from duecast.trees.settings import Schedule, TreeSettings
from duecast.trees.validation import cross_validate

SMALL_MODEL_SETTINGS = TreeSettings(
    iterations=20, learning_rate=0.2, max_depth=3, min_leaf_rows=20, l2=10.0, seed=SEED
)
FOLD_SETTINGS = replace(REPAY_DAY_SETTINGS, iterations=100)

RISK_MONOTONE_CONSTRAINTS = {"user_repay_ratio": -1, "rate": 1}

# Cost of predicting a repayment too early, relative to predicting it too late.
EARLY_ERROR_WEIGHT = 3.0


def fit_overdue_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit a classifier with balanced class weights and return each loan's overdue probability."""
    loans = _load_labelled_loans(spark, folder)
    loans = with_class_weights(
        loans, "overdue", learned_from=loans.where(~col("held_out"))
    )
    model = _fit_overdue(
        loans, SMALL_MODEL_SETTINGS, output, weight="class_weight"
    ).model
    return _predict_overdue_probabilities(
        loans, model, when(~col("held_out"), col("class_weight")).alias("weight")
    )


def fit_timing_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit a one-vs-rest classifier and predict whether each loan will be early, on time or overdue."""
    timing_label = (
        when(col("label") == OVERDUE_CLASS, "overdue")
        .when(col("label") == 0, "on_time")
        .otherwise("early")
    )
    loans = _load_labelled_loans(spark, folder).withColumn("timing", timing_label)
    classifier = fit_classifier(
        loans,
        MODEL_INPUTS,
        "timing",
        SMALL_MODEL_SETTINGS,
        held_out="held_out",
        one_versus_all=True,
    )
    classifier.save(spark, output or new_output_path(spark, "model"))
    return classifier.predict(loans).select(
        "listing_id", "held_out", "timing", "predicted_timing", "probabilities"
    )


def fit_days_early_regressor(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit a regressor on repaid loans and predict how many days early each one is repaid."""
    loans = filter_repaid_loans(_load_labelled_loans(spark, folder))
    model = _fit_and_save(
        loans,
        Learner(DAYS_EARLY, objectives.SquaredError(), SMALL_MODEL_SETTINGS),
        output,
    ).model
    return _predict_days_early(loans, model)


def fit_gradient_sampled_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict overdue probabilities using gradient-based one-side sampling (GOSS).

    Each tree is trained on the 20% of loans with the largest gradients and one eighth of the rest.
    """
    loans = _load_labelled_loans(spark, folder)
    settings = replace(SMALL_MODEL_SETTINGS, top_gradient_share=0.2, row_share=1 / 8)
    fit_result = _fit_overdue(loans, settings, output)
    weights = (
        fit_result.last_weights()
        .select("row_id", "sample_weight")
        .toDF("listing_id", "last_weight")
    )
    return _predict_overdue_probabilities(
        loans.join(weights, "listing_id"), fit_result.model, col("last_weight")
    )


def fit_dropout_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit a boosted classifier with tree dropout (DART) and return overdue probabilities and final tree weights."""
    # Dropout already shrinks the trees, so they need less L2 regularisation.
    loans = _load_labelled_loans(spark, folder)
    settings = replace(SMALL_MODEL_SETTINGS, dropout=0.1, l2=1.0)
    model = _fit_overdue(loans, settings, output).model
    return _predict_overdue_probabilities(
        loans,
        model,
        lit([tree.shrinkage for tree in model.trees]).alias("tree_weights"),
    )


def fit_forest_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit a random forest and return the per-tree overdue probabilities and their mean."""
    loans = _load_labelled_loans(spark, folder)
    settings = replace(SMALL_MODEL_SETTINGS, row_share=0.4, feature_share=0.4, l2=0.0)
    with TrainingSet(
        loans, MODEL_INPUTS, "overdue", part=holdout_part("held_out")
    ) as training_set:
        [forest] = fit_forests(training_set, [OVERDUE], settings)
    ModelStore(spark, output or new_output_path(spark, "model")).save([forest])
    # Rounding error can push a pure leaf's probability slightly outside [0, 1].
    tree_probabilities = transform(
        scoring.tree_outputs(loans, forest),
        lambda probability: clamp(probability, 0.0, 1.0),
    )
    scored = loans.select(
        "listing_id",
        "held_out",
        "overdue",
        tree_probabilities.alias("tree_probabilities"),
    )
    return scored.withColumn(
        "probability", array_sum("tree_probabilities") / settings.iterations
    )


def fit_monotone_classifier(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    directions: Mapping[str, int] | None = None,
    gain_factors: Mapping[str, float] | None = None,
) -> DataFrame:
    """Fit an overdue classifier with monotone constraints and score each loan as is and under two what-if scenarios.

    By default, the probability is non-increasing in ``user_repay_ratio`` and non-decreasing in ``rate``.
    Each scenario increases one of these two features.
    """
    loans = _load_labelled_loans(spark, folder)
    directions = RISK_MONOTONE_CONSTRAINTS if directions is None else directions
    settings = replace(
        SMALL_MODEL_SETTINGS, directions=directions, gain_factors=gain_factors or {}
    )
    model = _fit_overdue(loans, settings, output).model
    scenarios = {
        "probability": {},
        "p_better_record": {"user_repay_ratio": 0.2},
        "p_higher_rate": {"rate": 1.0},
    }
    scored = loans.withColumn(
        "chances", scoring.predict_scenarios(loans, model, list(scenarios.values()))
    )
    probability_cols = [
        col("chances")[position].alias(name) for position, name in enumerate(scenarios)
    ]
    return scored.select("listing_id", "held_out", "overdue", *probability_cols)


def cautious_loss(days_early: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    return (
        np.where(predicted > days_early, EARLY_ERROR_WEIGHT, 1.0)
        * (predicted - days_early) ** 2
    )


def cautious_derivatives(
    days_early: np.ndarray, predicted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hessian = 2 * np.where(predicted > days_early, EARLY_ERROR_WEIGHT, 1.0)
    return hessian * (predicted - days_early), hessian


def fit_custom_objective(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    derivatives: Callable[
        [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
    ] = cautious_derivatives,
    loss: Callable[[np.ndarray, np.ndarray], np.ndarray] = cautious_loss,
) -> DataFrame:
    """Predict days early with a custom objective.

    The default is an asymmetric squared error with a higher penalty for predicting a repayment too early.
    """
    loans = filter_repaid_loans(_load_labelled_loans(spark, folder))
    metric = objectives.RowMetric("custom_loss", loss)
    learner = Learner(
        DAYS_EARLY,
        objectives.CustomObjective(derivatives),
        SMALL_MODEL_SETTINGS,
        metrics=[metric],
    )
    scored = _predict_days_early(loans, _fit_and_save(loans, learner, output).model)
    return scored.withColumn(
        "loss", scoring.row_metric(metric, "days_early", "prediction")
    )


def fit_loan_ranker(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit a pairwise ranker that scores early repayments highest and overdue loans lowest within each deal date."""
    return _fit_ranker_and_score(
        _load_labelled_loans(spark, folder), objectives.PairwiseRanking(), [1], output
    )


def fit_top_weighted_ranker(
    spark: SparkSession, folder: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Rank each deal date's loans with LambdaRank at cutoff ``k`` and return their positions and final gradients."""
    ranked = checkpoint_frame(
        _fit_ranker_and_score(
            _load_labelled_loans(spark, folder),
            objectives.LambdaRank(k=k),
            sorted({1, k}),
            output,
        )
    )
    gradients = compute_lambdarank_gradients(
        ranked, "auditing_date", "score", "relevance", "listing_id", k
    ).drop("curvature")
    return with_positions(ranked, "auditing_date", "score", "listing_id").join(
        gradients, "listing_id"
    )


def continue_training(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    iterations: int = 10,
    learning_rates: Schedule = lambda iteration: 0.2 * 0.9 ** (iteration - 1),
) -> DataFrame:
    """Warm-start from the saved overdue model and return its base score and the score added by the new trees.

    By default, the learning rate decays exponentially.
    """
    [base_model] = ModelStore(spark, folder).load(OVERDUE)
    loans = _load_labelled_loans(spark, folder, base_model.feature_names)
    settings = replace(
        SMALL_MODEL_SETTINGS,
        iterations=iterations,
        schedules={"learning_rate": learning_rates},
    )
    learner = Learner(
        OVERDUE, objectives.BinaryLogLoss(), settings, continues=base_model
    )
    model = _fit_and_save(
        loans,
        learner,
        output,
        base_model.feature_names,
        start=scoring.raw_scores(loans, base_model),
    ).model
    incremental_model = model.through(
        model.last_iteration, first=model.last_iteration - iterations + 1
    )
    scored = loans.select(
        "listing_id",
        "held_out",
        "overdue",
        F.round(scoring.raw_scores(loans, base_model)[0], SCORE_DECIMALS).alias(
            "base_score"
        ),
        scoring.raw_scores(loans, incremental_model)[0].alias("added_score"),
    )
    return scored.withColumn(
        "probability", 1 / (1 + exp(-(col("base_score") + col("added_score"))))
    )


def cross_validate_repay_day(
    spark: SparkSession, folder: str, settings: TreeSettings = FOLD_SETTINGS
) -> DataFrame:
    """Return the 33-class model's stratified five-fold validation loss over all loans, up to the best iteration."""
    loans = checkpoint_frame(
        with_folds(
            _load_labelled_loans(spark, folder),
            "listing_id",
            NUM_FOLDS,
            SEED,
            strata=["label"],
        )
    )
    learner = Learner(
        "fold", objectives.Softmax(CLASS_COUNT), settings, measure_training=False
    )
    curves = cross_validate(loans, MODEL_INPUTS, "label", NUM_FOLDS, learner).drop(
        "dataset", "metric"
    )
    return curves.toDF("iteration", "fold_losses", "loss_mean", "loss_std")


def best_split_per_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Find the split of each feature that best separates overdue loans from the rest, using all labelled loans."""
    book = LoanBook(spark, folder)
    best_splits = exact.find_best_binary_splits(
        with_model_inputs(book, book.labelled_loans), MODEL_INPUTS, is_overdue()
    )
    return best_splits.withColumnsRenamed(
        {"left_rows": "left_loans", "right_rows": "right_loans"}
    )


def boost_stumps(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an interpretable days-early model of 20 exact decision stumps on all repaid loans, returning one row per stump."""
    loans = filter_repaid_loans(_load_labelled_loans(spark, folder))
    stumps = exact.fit_stumps(
        loans,
        MODEL_INPUTS,
        "days_early",
        SMALL_MODEL_SETTINGS.iterations,
        SMALL_MODEL_SETTINGS.learning_rate,
    )
    schema = "iteration int, feature string, threshold double, left_value double, right_value double, mse double"
    return create_small_dataframe(spark, stumps, schema)


def refit_leaves(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refit the days-early model on all repaid loans, save it as a new model and return the old and new leaf values."""
    book = LoanBook(spark, folder)
    loans, [base_model] = prepare_for_scoring(
        book, filter_repaid_loans(book.labelled_loans), DAYS_EARLY
    )
    model, leaves = refit(loans, base_model, "days_early")
    ModelStore(spark, output or new_output_path(spark, "model")).save([model])
    return leaves.drop("class_id").withColumnRenamed("rows", "loans")


def _load_labelled_loans(
    spark: SparkSession, folder: str, feature_names: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Load labelled loans with their features, checkpointed for reuse in both fitting and scoring."""
    book = LoanBook(spark, folder)
    loans = with_model_inputs(book, book.labelled_loans, feature_names).select(
        "listing_id", "auditing_date", "label", *feature_names
    )
    return checkpoint_frame(loans).withColumns(
        {"held_out": is_later_deal(), "overdue": is_overdue()}
    )


def filter_repaid_loans(loans: DataFrame) -> DataFrame:
    return loans.where(col("label") < OVERDUE_CLASS).withColumnRenamed(
        "label", "days_early"
    )


def _fit_and_save(
    loans: DataFrame,
    learner: Learner,
    output: str | None,
    feature_names: Sequence[str] = MODEL_INPUTS,
    **columns,
) -> FitResult:
    """Fit a model using ``learner.name`` as the target column, and save it with its learning curves."""
    spark = loans.sparkSession
    binning = learner.settings.binning
    with TrainingSet(
        loans,
        feature_names,
        learner.name,
        part=holdout_part("held_out"),
        binning=binning,
        **columns,
    ) as training_set:
        [fit_result] = fit_boosted_models(training_set, [learner])
    ModelStore(spark, output or new_output_path(spark, "model")).save(
        [fit_result.model], fit_result.history
    )
    return fit_result


def _fit_ranker_and_score(
    loans: DataFrame,
    objective: objectives.Objective,
    cutoffs: Sequence[int],
    output: str | None,
) -> DataFrame:
    """Fit a ranker grouped by deal date, save it with its holdout NDCG at ``cutoffs``, and score the loans."""
    spark = loans.sparkSession
    loans = loans.withColumn("relevance", relevance())
    with TrainingSet(
        loans,
        MODEL_INPUTS,
        "relevance",
        part=holdout_part("held_out"),
        group="auditing_date",
    ) as training_set:
        model = fit_boosted_models(
            training_set, [Learner("ranker", objective, SMALL_MODEL_SETTINGS)]
        )[0].model

    # There is no early stopping, so the full learning curve is computed in one job after training.
    stage_cols = posexplode_outer(scoring.staged_scores(loans, model)).alias(
        "stage", "score"
    )
    staged_scores = loans.where("held_out").select(
        "listing_id", "auditing_date", "relevance", stage_cols
    )
    ranking_metrics = compute_ranking_metrics(
        staged_scores,
        ["stage", "auditing_date"],
        "score",
        "relevance",
        "listing_id",
        cutoffs,
    )
    group_cols = [
        (col("stage") + 1).alias("iteration"),
        format_string("ndcg@%d", "k").alias("metric"),
    ]
    curve = ranking_metrics.groupBy(*group_cols).agg(avg("ndcg").alias("metric_value"))
    metadata_cols = {"model_name": lit(model.name), "dataset": lit(VALIDATION)}
    ModelStore(spark, output or new_output_path(spark, "model")).save(
        [model], curve.withColumns(metadata_cols)
    )

    score = scoring.prediction(loans, model).alias("score")
    return loans.select("listing_id", "auditing_date", "held_out", "relevance", score)


def _fit_overdue(
    loans: DataFrame, settings: TreeSettings, output: str | None, **columns
) -> FitResult:
    return _fit_and_save(
        loans, Learner(OVERDUE, objectives.BinaryLogLoss(), settings), output, **columns
    )


def _predict_overdue_probabilities(
    loans: DataFrame, model: Model, extra_col: Column
) -> DataFrame:
    probability = scoring.prediction(loans, model).alias("probability")
    return loans.select("listing_id", "held_out", "overdue", extra_col, probability)


def _predict_days_early(loans: DataFrame, model: Model) -> DataFrame:
    return loans.select(
        "listing_id",
        "held_out",
        "days_early",
        scoring.prediction(loans, model).alias("prediction"),
    )
