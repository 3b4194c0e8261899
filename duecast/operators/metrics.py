"""Model evaluation metrics over scored rows, and summaries of training history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    lit,
    log,
    max_by,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from duecast.functions import ColumnOrName, as_column
from duecast.functions.arrays import array_argmax
from duecast.operators.running import with_running_totals, slice_by_range

# Probabilities are clipped to this minimum before taking logarithms.
MIN_PROBABILITY = 1e-15
# Scores are compared at this many decimals, so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 9


def multi_logloss(probabilities: ColumnOrName, label: ColumnOrName) -> Column:
    """Return the per-row multiclass log loss. Like the next four losses, it is averaged to get the metric."""
    return _negative_log_likelihood(get(probabilities, as_column(label)))


def multi_error(probabilities: ColumnOrName, label: ColumnOrName) -> Column:
    return (array_argmax(probabilities) != as_column(label)).cast("double")


def binary_logloss(probability: ColumnOrName, label: ColumnOrName) -> Column:
    probability = as_column(probability)
    return _negative_log_likelihood(
        when(as_column(label) == 1, probability).otherwise(1 - probability)
    )


def binary_error(probability: ColumnOrName, label: ColumnOrName) -> Column:
    return ((as_column(probability) > 0.5) != (as_column(label) == 1)).cast("double")


def squared_error(prediction: ColumnOrName, label: ColumnOrName) -> Column:
    return F.pow(as_column(prediction) - as_column(label), 2)


def compute_mean_losses(df: DataFrame, loss_cols: Sequence[str]) -> DataFrame:
    """Return (metric, metric_value, rows) for each per-row loss column, ignoring null losses."""
    means = [
        struct(avg(name).alias("metric_value"), count(name).alias("rows")).alias(name)
        for name in loss_cols
    ]
    return (
        df.agg(*means)
        .unpivot([], list(loss_cols), "metric", "mean")
        .select("metric", "mean.*")
    )


def weighted_absolute_error(
    prediction: ColumnOrName, label: ColumnOrName, weight: ColumnOrName
) -> Column:
    """Return the weighted mean absolute error as an aggregate expression; null if the weights sum to 0."""
    return try_divide(
        F.sum(as_column(weight) * F.abs(as_column(prediction) - as_column(label))),
        F.sum(weight),
    )


def auc(
    scored_df: DataFrame,
    score: ColumnOrName,
    label: ColumnOrName,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``rows``, ``positives`` and the exact ROC ``auc`` per group.

    Ties count as half, and ``auc`` is null unless both classes are present. Positive-negative pairs are counted
    with a distributed running total over distinct scores and are never materialized.
    """
    label = as_column(label)
    score_counts = scored_df.groupBy(*group_cols, as_column(score).alias("score")).agg(
        count_if(label == 1).alias("positives"), count_if(label == 0).alias("negatives")
    )
    running_totals = with_running_totals(
        slice_by_range(score_counts, [*group_cols, "score"]),
        group_cols,
        ["score"],
        ["negatives"],
    )
    u_statistic = F.sum(
        col("positives") * (col("negatives_running") - col("negatives") / 2)
    )
    positives = zeroifnull(F.sum("positives"))
    negatives = zeroifnull(F.sum("negatives"))
    return running_totals.groupBy(*group_cols).agg(
        (positives + negatives).alias("rows"),
        positives.alias("positives"),
        try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    )


def compute_auc_with_metrics(
    scored_df: DataFrame,
    score_col: str,
    label_col: str,
    group_cols: Sequence[str],
    metrics: Sequence[Column],
) -> DataFrame:
    """Return ``auc`` per group together with ``metrics``, which are aliased aggregate expressions."""
    return auc(scored_df, score_col, label_col, group_cols).join(
        scored_df.groupBy(*group_cols).agg(*metrics), list(group_cols)
    )


def find_early_stopping_points(
    history: DataFrame, curve_col: str, loss_col: str, patience: int
) -> DataFrame:
    """Find where each curve of (iteration, loss) rows would stop after ``patience`` iterations without improvement."""
    iteration = col("iteration")
    curve_window = Window.partitionBy(curve_col)
    running_best = F.min(struct(loss_col, "iteration")).over(
        curve_window.orderBy("iteration")
    )
    stop_iteration = F.min(
        when(iteration - col("best.iteration") >= patience, iteration)
    ).over(curve_window)
    annotated_df = history.withColumn("best", running_best).withColumn(
        "exhausted", stop_iteration
    )
    return (
        annotated_df.where(iteration <= coalesce("exhausted", iteration))
        .groupBy(curve_col)
        .agg(
            F.max("best.iteration").alias("best_round"),
            F.min(loss_col).alias("best_loss"),
            F.max(loss_col).alias("worst_loss"),
            F.max(iteration).alias("stop_round"),
            (count("exhausted") > 0).alias("stopped_early"),
        )
    )


def summarise_loss_curves(
    history: DataFrame, curve_cols: Sequence[str], loss_col: str
) -> DataFrame:
    """Return each curve's lowest, highest and last loss, and the first iteration that reaches the lowest."""
    return history.groupBy(*curve_cols).agg(
        F.min(struct(loss_col, "iteration"))["iteration"].alias("best_iteration"),
        F.min(loss_col).alias("lowest_loss"),
        F.max(loss_col).alias("highest_loss"),
        max_by(loss_col, "iteration").alias("last_loss"),
    )


def summarise_folds(history: DataFrame, fold_col: str, loss_col: str) -> DataFrame:
    """Return the fold losses, their mean and their population standard deviation for each iteration up to the best."""
    summary = history.groupBy("iteration").agg(
        sort_array(collect_list(struct(fold_col, loss_col)))[loss_col].alias(
            "fold_losses"
        ),
        avg(loss_col).alias("loss_mean"),
        stddev_pop(loss_col).alias("loss_std"),
    )
    # An unpartitioned window is safe here because there is only one row per iteration.
    best_iteration = F.min(struct("loss_mean", "iteration")).over(Window.partitionBy())[
        "iteration"
    ]
    return (
        summary.withColumn("best", best_iteration)
        .where(col("iteration") <= col("best"))
        .drop("best")
    )


def _negative_log_likelihood(probability: Column) -> Column:
    return -log(greatest(probability, lit(MIN_PROBABILITY)))
