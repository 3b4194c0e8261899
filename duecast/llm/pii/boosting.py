"""Gradient-boosted trees on binary features, compiled into a SQL expression.

Spans with identical features are interchangeable, so Spark aggregates them and training uses one row per pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exp, expr, when

FEATURE_BITS = 63


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``max_patterns`` bounds training memory by dropping the lowest-weight patterns."""

    trees: int = 24
    depth: int = 4
    learning_rate: float = 0.5
    l2: float = 1.0
    min_gain: float = 1.0
    max_patterns: int = 100_000


def fit_boosted_classifier(
    labelled: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> Column:
    """Fit on (features, label, weight) rows and return the positive-class probability as an expression of ``features``."""
    weight = col("weight")
    patterns = labelled.groupBy("features").agg(
        F.sum(weight).alias("total"),
        F.sum(when(col("label"), weight).otherwise(0)).alias("positive"),
    )
    rows = (
        patterns.orderBy(desc("total"), "features")
        .limit(settings.max_patterns)
        .collect()
    )
    feature_matrix = (
        np.array([row.features for row in rows], np.int64)[:, None]
        >> np.arange(FEATURE_BITS)
        & 1
        == 1
    )
    total_weight, positive_weight = (
        np.array([row[name] for row in rows], float) for name in ("total", "positive")
    )

    scores, trees = np.zeros(len(rows)), []

    def build_tree(indices: np.ndarray, gradients: np.ndarray, depth: int) -> str:
        """Fit a tree to ``indices``, update their scores and return its SQL. ``gradients`` stacks gradients and Hessians."""
        node_sums = gradients[:, indices].sum(axis=1, keepdims=True)
        true_sums = gradients[:, indices] @ feature_matrix[indices]
        gains = (
            _structure_score(true_sums, settings.l2)
            + _structure_score(node_sums - true_sums, settings.l2)
            - _structure_score(node_sums, settings.l2)
        )
        split_bit = int(gains.round(9).argmax())
        if depth == 0 or gains[split_bit] < settings.min_gain:
            leaf_value = round(
                float(
                    -settings.learning_rate
                    * node_sums[0, 0]
                    / (node_sums[1, 0] + settings.l2)
                ),
                4,
            )
            scores[indices] += leaf_value
            return f"{leaf_value}D"
        true_sql, false_sql = (
            build_tree(
                indices[feature_matrix[indices, split_bit] == branch],
                gradients,
                depth - 1,
            )
            for branch in (True, False)
        )
        return f"if(features & {1 << split_bit}L != 0, {true_sql}, {false_sql})"

    for _ in range(settings.trees):
        probability = 1 / (1 + np.exp(-scores))
        gradients = np.array(
            [
                total_weight * probability - positive_weight,
                total_weight * probability * (1 - probability),
            ]
        )
        trees.append(build_tree(np.arange(len(rows)), gradients, settings.depth))
    return 1 / (1 + exp(-expr(" + ".join(trees))))


def _structure_score(gradient_sums: np.ndarray, l2: float) -> np.ndarray:
    return gradient_sums[0] ** 2 / (gradient_sums[1] + l2)
