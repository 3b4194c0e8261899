"""Regression forests. Trees are independent, so the trees of all forests are grown together in a few shared passes."""

from __future__ import annotations

from collections.abc import Container, Iterator, Sequence

import numpy as np

from duecast.trees.batches import Batch, deterministic_uniform
from duecast.trees.dataset import TRAIN_PART, TrainingSet, get_binned_features
from duecast.trees.growth import Growth, TreeGrower, resolve_bin_thresholds
from duecast.trees.model import Model, Tree, find_leaf_positions
from duecast.trees.objectives import SquaredError
from duecast.trees.settings import TreeSettings


def fit_forests(
    dataset: TrainingSet,
    targets: Sequence[str],
    settings: TreeSettings,
    settle: bool = False,
) -> list[Model]:
    """Fit one forest of ``settings.iterations`` trees per target, using the rows where that target is not missing.

    A forest's raw score is the mean of its trees, which is a probability for a 0/1 label. With ``settle``,
    leaf values are refit on all labeled training rows instead of each tree's sample, which guarantees that
    the forest fits those rows at least as well as their mean does.
    """
    rng = np.random.default_rng(settings.seed)
    tree_seeds = rng.integers(1 << 62, size=settings.iterations).tolist()
    sample_fraction = settings.row_share
    sums = (
        dataset.sum(_label_sums)
        .get("labels", np.zeros(2 * len(targets)))
        .reshape(2, -1)
    )
    means = sums[0] / np.maximum(sums[1], 1)

    def get_labeled_rows(batch: Batch, target: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the bins and labels of a target's labeled rows. Labels are centered to limit precision loss in sums."""
        labels = np.atleast_2d(batch["label"])[target]
        labeled_indices = np.flatnonzero(~np.isnan(labels))
        return (
            get_binned_features(batch).take(labeled_indices, axis=1),
            labels[labeled_indices] - means[target],
        )

    def generate_tree_inputs(
        batch: Batch, requested_trees: Container[str]
    ) -> Iterator[tuple]:
        for tree_index, seed in enumerate(tree_seeds):
            sample = batch.where(
                (batch["part"] == TRAIN_PART)
                & (deterministic_uniform(batch["row_id"], seed) < sample_fraction)
            )
            for target in range(len(targets)):
                if (name := _tree_name(target, tree_index)) in requested_trees:
                    bins, labels = get_labeled_rows(sample, target)
                    yield name, bins, -labels, np.ones(len(labels))

    tree_names = [
        _tree_name(target, tree_index)
        for tree_index in range(len(tree_seeds))
        for target in range(len(targets))
    ]
    growers = {name: TreeGrower(dataset.bins, settings, rng) for name in tree_names}
    Growth(dataset.rows, generate_tree_inputs).complete(growers)
    nodes_by_tree = {name: grower.nodes for name, grower in growers.items()}

    def compute_leaf_sums(batch: Batch):
        train_batch = batch.where(batch["part"] == TRAIN_PART)
        for target in range(len(targets)):
            bins, labels = get_labeled_rows(train_batch, target)
            for name in (
                _tree_name(target, tree_index) for tree_index in range(len(tree_seeds))
            ):
                leaves = find_leaf_positions(nodes_by_tree[name], bins)
                yield name, [
                    np.bincount(leaves, weights, len(nodes_by_tree[name]))
                    for weights in (labels, None)
                ]

    for name, totals in dataset.sum(compute_leaf_sums).items() if settle else ():
        label_sums, row_counts = (
            _subtree_totals(nodes_by_tree[name], leaf_totals)
            for leaf_totals in totals.reshape(2, -1)
        )
        nodes_by_tree[name]["value"], nodes_by_tree[name]["count"] = (
            label_sums / np.maximum(row_counts, 1),
            row_counts,
        )

    def build_tree(target: int, tree_index: int) -> Tree:
        nodes = nodes_by_tree[_tree_name(target, tree_index)]
        tree_weight = 1 / len(tree_seeds)
        values = (nodes["value"] + means[target]) * tree_weight
        return Tree(
            tree_index + 1, 0, tree_weight, resolve_bin_thresholds(nodes, dataset.bins)
        ).with_values(values)

    forests = [
        tuple(build_tree(target, tree_index) for tree_index in range(len(tree_seeds)))
        for target in range(len(targets))
    ]
    return [
        Model(name, SquaredError.name, 1, dataset.bins.names, trees)
        for name, trees in zip(targets, forests)
    ]


def _subtree_totals(nodes: np.ndarray, leaf_totals: np.ndarray) -> np.ndarray:
    """Propagate leaf totals up the tree, returning the subtree total of every node."""
    totals = leaf_totals.copy()
    for position in np.flatnonzero(nodes["left"])[::-1]:
        left = nodes["left"][position]
        totals[position] = totals[left] + totals[left + 1]
    return totals


def _label_sums(batch: Batch):
    labels = np.atleast_2d(batch.where(batch["part"] == TRAIN_PART)["label"])
    yield "labels", [np.nansum(labels, axis=1), (~np.isnan(labels)).sum(axis=1)]


def _tree_name(target: int, tree_index: int) -> str:
    return f"target {target} tree {tree_index}"
