"""Cross-validation for rankers whose query groups are given only as counts of consecutive rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, lit

from duecast.operators.joins import Lookup
from duecast.operators.ranking import compute_ranking_metrics
from duecast.operators.sampling import with_balanced_group_folds, with_groups_from_sizes
from duecast.sources.folders import checkpoint_frame
from duecast.trees.boosting import VALIDATION, Learner, fit_boosted_models
from duecast.trees.dataset import TrainingSet
from duecast.trees.model import Model
from duecast.trees.objectives import LambdaRank
from duecast.trees.scoring import staged_scores
from duecast.trees.settings import TreeSettings
from duecast.trees.validation import across_folds, measure_stages, ndcg_at


class RankerCVResult(NamedTuple):
    """The result of ``cross_validate_ranker``.

    Attributes:
        scored: The input rows with their ``group_id``, ``fold``, out-of-fold ``score``, and their group's ``ndcg``
            under those scores.
        curve: Mean NDCG of the held-out groups after each iteration, aggregated by ``across_folds``.
        models: The fitted ranker for each fold.
    """

    scored: DataFrame
    curve: DataFrame
    models: list[Model]


def cross_validate_ranker(
    df: DataFrame,
    group_sizes: DataFrame | Sequence[int],
    feature_cols: Sequence[str],
    label_col: str,
    settings: TreeSettings,
    num_folds: int = 5,
    k: int = 10,
    key_col: str = "listing_id",
) -> RankerCVResult:
    """Run group k-fold cross-validation of LambdaRank, training all folds in shared passes over one copy of the data.

    ``df`` and ``group_sizes`` are passed to ``with_groups_from_sizes``. The unique ``key_col`` breaks score ties.
    """
    df = checkpoint_frame(
        with_balanced_group_folds(
            checkpoint_frame(with_groups_from_sizes(df, group_sizes)),
            "group_id",
            num_folds,
        )
    )
    learners = [
        Learner(f"fold {fold}", LambdaRank(k=k), settings, {VALIDATION: fold})
        for fold in range(num_folds)
    ]
    options = {
        "key": key_col,
        "part": "fold",
        "group": "group_id",
        "binning": settings.binning,
        "outputs": num_folds,
    }
    with TrainingSet(df, feature_cols, label_col, **options) as training_set:
        models = [result.model for result in fit_boosted_models(training_set, learners)]

    fold_dfs = [df.where(col("fold") == fold) for fold in range(num_folds)]
    staged = [
        fold_df.withColumn("score", staged_scores(fold_df, model))
        for fold_df, model in zip(fold_dfs, models)
    ]
    staged = checkpoint_frame(reduce(DataFrame.union, staged))
    eval_df = staged.select("fold", "score", key_col, "group_id", label_col).toDF(
        "fold", "score", "row_id", "group", "label"
    )
    eval_df = eval_df.withColumn("dataset", lit(VALIDATION))
    metrics_df = measure_stages(
        eval_df, ["score"], range(1, settings.iterations + 1), [ndcg_at(k)]
    )

    scored_df = staged.withColumn("score", element_at("score", -1))
    ndcg_lookup = Lookup.of(
        compute_ranking_metrics(
            scored_df, ["group_id"], "score", label_col, key_col, [k]
        ).select("group_id", "ndcg")
    )
    return RankerCVResult(
        ndcg_lookup.attach_to(scored_df, ["group_id"]),
        across_folds(metrics_df, num_folds),
        models,
    )
