"""Model scoring for DataFrames. Each function returns a column and adds no shuffle.

Features are resolved by name, and ``MissingFeaturesError`` is raised before any job starts if one is absent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from duecast.features.vectors import feature_vector
from duecast.functions import ColumnOrName, as_column
from duecast.trees.batches import to_list_array, to_numpy
from duecast.trees.model import Model, find_leaf_positions
from duecast.trees.objectives import RowMetric, evaluate_row_metric, get_objective
from duecast.trees.shapley import add_contributions
from duecast.trees.sparse import SparseFeatureMatrix


def get_required_features(models: Sequence[Model]) -> list[str]:
    return list(dict.fromkeys(name for model in models for name in model.feature_names))


def raw_scores(df: DataFrame, model: Model) -> Column:
    """Return an array column with the raw score of each class."""
    return _apply_batch_kernel(df, model.feature_names, model.raw_scores)


def sparse_raw_scores(
    df: DataFrame, model: Model, names_col: str, dense: Sequence[str] = ()
) -> Column:
    """Return ``raw_scores`` from the active binary features in the array ``names_col`` and the ``dense`` columns."""
    indicators = sorted(set(model.feature_names) - set(dense))
    model, vocabulary = model.widened([*dense, *indicators]), pa.array(
        indicators, pa.string()
    )

    @arrow_udf("array<double>")
    def apply_model(vectors: pa.Array, active_names: pa.Array) -> pa.Array:
        positions = pc.index_in(active_names.flatten(), vocabulary).fill_null(-1)
        active_positions = pa.ListArray.from_arrays(
            pc.subtract(active_names.offsets, active_names.offsets[0]), positions
        )
        return to_list_array(
            model.raw_scores(
                SparseFeatureMatrix(
                    np.ascontiguousarray(to_numpy(vectors).T), active_positions
                )
            )
        )

    return apply_model(feature_vector(df, dense), coalesce(names_col, F.array()))


def predictions(df: DataFrame, *models: Model) -> Column:
    """Return an array column of class probabilities or a single regression value, averaged across models."""
    if len({model.num_class for model in models}) != 1:
        raise ValueError("averaged models must have the same number of classes")
    return combine_predictions(df, models, lambda outputs: sum(outputs) / len(outputs))


def concat_predictions(df: DataFrame, models: Sequence[Model]) -> Column:
    """Concatenate the ``predictions`` of all models into one array column."""
    return combine_predictions(df, models, np.concatenate)


def combine_predictions(
    df: DataFrame, models: Sequence[Model], combine: Callable[[list], np.ndarray]
) -> Column:
    """Apply ``combine`` to the models' predictions, each an outputs x rows matrix, and return an array column."""
    feature_names = get_required_features(models)
    ensemble = [
        (
            model,
            get_objective(model.objective, model.num_class),
            [feature_names.index(name) for name in model.feature_names],
        )
        for model in models
    ]

    def predict(features: np.ndarray) -> np.ndarray:
        return combine(
            [
                objective.predictions(model.raw_scores(features[indices]))
                for model, objective, indices in ensemble
            ]
        )

    return _apply_batch_kernel(df, feature_names, predict)


def scores_and_predictions(df: DataFrame, model: Model) -> Column:
    """Return ``raw_scores`` followed by ``predictions`` in one array column, traversing the trees only once."""
    objective = get_objective(model.objective, model.num_class)

    def score_and_predict(features: np.ndarray) -> np.ndarray:
        scores = model.raw_scores(features)
        return np.concatenate([scores, objective.predictions(scores)])

    return _apply_batch_kernel(df, model.feature_names, score_and_predict)


def prediction(df: DataFrame, model: Model) -> Column:
    """Return the probability, regression value or ranking score of a single-output model."""
    return predictions(df, model)[0]


def predict_scenarios(
    df: DataFrame, model: Model, scenarios: Sequence[Mapping[str, float]]
) -> Column:
    """Concatenate the ``predictions`` for each scenario, a mapping from feature name to additive offset."""
    objective = get_objective(model.objective, model.num_class)
    if unknown := {name for scenario in scenarios for name in scenario} - set(
        model.feature_names
    ):
        raise ValueError(
            f"{model.name} has no feature named {', '.join(sorted(unknown))}"
        )
    offsets = np.array(
        [
            [[scenario.get(name, 0.0)] for name in model.feature_names]
            for scenario in scenarios
        ]
    )

    def predict(features: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                objective.predictions(model.raw_scores(features + offset))
                for offset in offsets
            ]
        )

    return _apply_batch_kernel(df, model.feature_names, predict)


def leaf_indexes(df: DataFrame, model: Model) -> Column:
    """Return an array column with the row's leaf index in each used tree."""
    trees = model.used_trees

    def find_leaf_indexes(features: np.ndarray) -> np.ndarray:
        return np.array(
            [
                tree.nodes["index"].take(find_leaf_positions(tree.nodes, features))
                for tree in trees
            ]
        )

    return _apply_batch_kernel(
        df, model.feature_names, find_leaf_indexes, element_type="int"
    )


def tree_outputs(df: DataFrame, model: Model) -> Column:
    """Return an array column with each used tree's output before shrinkage."""
    trees = model.used_trees
    return _apply_batch_kernel(
        df,
        model.feature_names,
        lambda features: np.array(
            [tree.predict(features) / tree.shrinkage for tree in trees]
        ),
    )


def shap_contributions(df: DataFrame, model: Model, class_id: int = 0) -> Column:
    """Return an array column of per-feature SHAP values, then the expected value. It sums to the class's raw score."""
    trees = [tree for tree in model.used_trees if tree.class_id == class_id]

    def explain(features: np.ndarray) -> np.ndarray:
        contributions = np.zeros((len(features) + 1, features.shape[1]))
        for tree in trees:
            add_contributions(tree.nodes, features, contributions)
        return contributions

    return _apply_batch_kernel(df, model.feature_names, explain)


def staged_scores(df: DataFrame, model: Model, first: int = 1) -> Column:
    """Return an array column of a single-output model's raw score after each stored iteration from ``first`` on."""
    return _build_staged_column(df, model, first, lambda scores: scores)


def staged_predictions(df: DataFrame, model: Model, first: int = 1) -> Column:
    """Return ``staged_scores`` converted to probabilities or regression values."""
    return _build_staged_column(
        df, model, first, get_objective(model.objective, model.num_class).predictions
    )


def _build_staged_column(
    df: DataFrame,
    model: Model,
    first: int,
    transform: Callable[[np.ndarray], np.ndarray],
) -> Column:
    def score_stages(features: np.ndarray) -> np.ndarray:
        return np.array(
            [
                transform(scores)[0].copy()
                for scores in islice(model.staged_scores(features), first - 1, None)
            ]
        )

    return _apply_batch_kernel(df, model.feature_names, score_stages)


def staged_losses(df: DataFrame, model: Model, label: ColumnOrName) -> Column:
    """Return an array column of the row's loss after each stored iteration, giving a learning curve in one scan."""
    objective = get_objective(model.objective, model.num_class)

    def compute_losses(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        stages = map(objective.predictions, model.staged_scores(features))
        return np.array(
            [
                evaluate_row_metric(objective.metric, labels, predicted)
                for predicted in stages
            ]
        )

    return _apply_batch_kernel(
        df, model.feature_names, compute_losses, as_column(label)
    )


def row_metric(
    metric: RowMetric, label: ColumnOrName, predicted: ColumnOrName
) -> Column:
    """Return the per-row value of a metric for a single-output model."""

    @arrow_udf("double")
    def compute_metric(labels: pa.Array, predicted_values: pa.Array) -> pa.Array:
        return pa.array(
            metric.per_row(to_numpy(labels), to_numpy(predicted_values)).astype(float)
        )

    return compute_metric(as_column(label).cast("double"), predicted)


def _apply_batch_kernel(
    df: DataFrame,
    feature_names: Sequence[str],
    kernel: Callable[..., np.ndarray],
    *extra_cols: Column,
    element_type="double",
) -> Column:
    """Run ``kernel`` on each Arrow batch, mapping a features x rows matrix to an outputs x rows matrix."""

    @arrow_udf(f"array<{element_type}>")
    def apply_model(*arrays: pa.Array) -> pa.Array:
        return to_list_array(
            kernel(*[np.ascontiguousarray(to_numpy(array).T) for array in arrays])
        )

    return apply_model(feature_vector(df, feature_names), *extra_cols)
