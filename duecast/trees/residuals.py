"""Analyze a saved model's residuals on newly labeled data and refit its leaf values."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.features.vectors import feature_vector
from duecast.functions import ColumnOrName, as_column
from duecast.sources.schemas import (
    ID,
    INT,
    NUMBER,
    TEXT,
    build_schema,
    create_small_dataframe,
)
from duecast.trees.batches import (
    Batch,
    PartialSumsFn,
    map_batches,
    sum_arrays,
    to_blocks,
)
from duecast.trees.dataset import cached
from duecast.trees.model import Model, Tree, find_leaf_positions
from duecast.trees.objectives import Objective, get_objective

# Refitted trees are re-evaluated on every pass until this many accumulate; then the scores are checkpointed.
CHECKPOINT_TREES = 128

_CELLS = build_schema(
    class_id=INT,
    feature=TEXT,
    bin=INT,
    rows=ID,
    gradient_sum=NUMBER,
    hessian_sum=NUMBER,
)
_LEAF_CHANGES = build_schema(
    iteration=INT,
    class_id=INT,
    leaf_index=INT,
    rows=ID,
    old_value=NUMBER,
    new_value=NUMBER,
)


def compute_gradient_histograms(
    df: DataFrame, model: Model, label: ColumnOrName
) -> DataFrame:
    """Sum a classifier's log-loss gradients and hessians by class, feature and bin.

    Bin edges are the model's split thresholds; bin -1 holds missing values. Tasks pre-aggregate, emitting one row
    per histogram cell rather than one per input row, class and feature.
    """
    objective = get_objective(model.objective, model.num_class)
    feature_names = model.feature_names
    nodes = np.concatenate([tree.nodes for tree in model.used_trees])
    bin_edges = [
        np.unique(nodes["threshold"][nodes["feature"] == feature])
        for feature in range(len(feature_names))
    ]

    def build_histogram(
        name: str, bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> pa.Table:
        counts = np.bincount(bins)
        num_classes = len(gradients)
        nonempty = np.flatnonzero(counts)
        return pa.table(
            {
                "class_id": np.repeat(
                    np.arange(num_classes, dtype=np.int32), len(nonempty)
                ),
                "feature": pa.repeat(name, num_classes * len(nonempty)),
                "bin": np.tile(nonempty.astype(np.int32) - 1, num_classes),
                "rows": np.tile(counts[nonempty], num_classes),
                "gradient_sum": np.concatenate(
                    [np.bincount(bins, grad)[nonempty] for grad in gradients]
                ),
                "hessian_sum": np.concatenate(
                    [np.bincount(bins, hess)[nonempty] for hess in hessians]
                ),
            }
        )

    def aggregate_batch(batch: Batch) -> pa.Table:
        probs = objective.predictions(model.raw_scores(batch["features"]))
        derivatives = probs - objective.targets(batch["label"]), probs * (1 - probs)
        bins = [
            np.where(np.isnan(x), 0, np.searchsorted(edges, x) + 1)
            for edges, x in zip(bin_edges, batch["features"])
        ]
        return pa.concat_tables(
            build_histogram(*feature, *derivatives)
            for feature in zip(feature_names, bins)
        )

    partial_sums_df = map_batches(
        _select_features_and_label(df, model, label), aggregate_batch, _CELLS
    )
    agg_exprs = [
        F.sum(name).alias(name) for name in ("rows", "gradient_sum", "hessian_sum")
    ]
    return partial_sums_df.groupBy("class_id", "feature", "bin").agg(*agg_exprs)


def refit(
    df: DataFrame, model: Model, label: ColumnOrName, decay: float = 0.9
) -> tuple[Model, DataFrame]:
    """Refit leaf values on ``df`` as ``decay * old_value + (1 - decay) * newton_step``, keeping the splits.

    Each iteration depends on the previous ones, so each requires its own pass. Returns the refitted model
    and a report with one row per leaf.
    """
    objective = get_objective(model.objective, model.num_class)
    blocks_df = cached(to_blocks(_select_features_and_label(df, model, label)))
    num_partitions = blocks_df.rdd.getNumPartitions()
    refitted: list[Tree] = []
    num_checkpointed, report_rows = 0, []
    try:
        for trees in model.iterations():
            if len(refitted) - num_checkpointed >= CHECKPOINT_TREES:
                score_fn = _make_score_updater(refitted[num_checkpointed:], objective)
                previous_df, blocks_df, num_checkpointed = (
                    blocks_df,
                    cached(to_blocks(blocks_df, {"scores": score_fn})),
                    len(refitted),
                )
                previous_df.unpersist()
            sums = sum_arrays(
                blocks_df,
                num_partitions,
                _make_leaf_aggregator(trees, refitted[num_checkpointed:], objective),
            )
            for tree in trees:
                new_tree, counts = _blend_leaf_values(
                    tree, sums.get(str(tree.class_id)), decay
                )
                refitted.append(new_tree)
                report_rows += _list_leaf_changes(tree, new_tree, counts)
    finally:
        blocks_df.unpersist()
    return replace(model, trees=tuple(refitted)), create_small_dataframe(
        df.sparkSession, report_rows, _LEAF_CHANGES
    )


def _blend_leaf_values(
    tree: Tree, sums: np.ndarray | None, decay: float
) -> tuple[Tree, np.ndarray]:
    """Return the tree with blended leaf values, and the number of rows that end in each node."""
    old_values = tree.nodes["value"]
    gradients, hessians, counts = (
        np.zeros((3, len(old_values))) if sums is None else sums.reshape(3, -1)
    )
    newton_step = tree.shrinkage * -gradients / np.maximum(hessians, 1e-15)
    return tree.with_values(
        np.where(
            tree.nodes["left"],
            old_values,
            decay * old_values + (1 - decay) * newton_step,
        )
    ), counts.astype(int)


def _list_leaf_changes(old: Tree, new: Tree, counts: np.ndarray) -> list[tuple]:
    columns = old.nodes["index"], counts, old.nodes["value"], new.nodes["value"]
    leaves = zip(*[column[old.nodes["left"] == 0].tolist() for column in columns])
    return [(old.iteration, old.class_id, *leaf) for leaf in leaves]


def _select_features_and_label(
    df: DataFrame, model: Model, label: ColumnOrName
) -> DataFrame:
    features = feature_vector(df, model.feature_names)
    return df.select(
        features.alias("features"), as_column(label).cast("double").alias("label")
    )


def _make_score_updater(
    trees: Sequence[Tree], objective: Objective
) -> Callable[[Batch], np.ndarray]:
    def update_scores(batch: Batch) -> np.ndarray:
        has_scores = "scores" in batch
        scores = (
            batch.unpacked("scores", np.float64).copy()
            if has_scores
            else np.zeros((objective.outputs, len(batch)))
        )
        for tree in trees:
            scores[tree.class_id] += tree.predict(batch["features"])
        return scores

    return update_scores


def _make_leaf_aggregator(
    trees: Sequence[Tree], previous_trees: Sequence[Tree], objective: Objective
) -> PartialSumsFn:
    score_fn = _make_score_updater(previous_trees, objective)

    def compute_partial_sums(batch: Batch):
        gradients, hessians = objective.derivatives(score_fn(batch), batch)
        for tree in trees:
            leaves = find_leaf_positions(tree.nodes, batch["features"])
            weights = gradients[tree.class_id], hessians[tree.class_id], None
            yield str(tree.class_id), [
                np.bincount(leaves, w, len(tree.nodes)) for w in weights
            ]

    return compute_partial_sums
