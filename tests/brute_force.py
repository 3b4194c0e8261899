"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

import json
import math
from itertools import combinations

import numpy as np
import pandas as pd

from duecast.plans.common_sql import MODEL_INPUTS_CTES
from tests.comparing import run_sql


def load_model_inputs(data_dir: str, cohort: str) -> pd.DataFrame:
    return run_sql(
        data_dir,
        f"WITH {MODEL_INPUTS_CTES} SELECT * FROM inputs WHERE cohort = '{cohort}'",
    ).to_pandas()


def load_saved_model(data_dir: str, model_name: str) -> tuple[dict, list[dict]]:
    """Return a saved model's row and its tree rows, each with the parsed tree JSON under ``root``."""
    [model] = run_sql(
        data_dir, f"SELECT * FROM saved_models WHERE model_name = '{model_name}'"
    ).to_pylist()
    trees = run_sql(
        data_dir,
        f"SELECT * FROM saved_trees WHERE model_name = '{model_name}' ORDER BY iteration, class_id",
    )
    return model, [
        {**tree, "root": json.loads(tree["tree_structure"])}
        for tree in trees.to_pylist()
    ]


def select_child(node: dict, row) -> dict:
    value = row[node["split_feature"]]
    goes_left = (
        node["default_left"] if math.isnan(value) else value <= node["threshold"]
    )
    return node["left_child" if goes_left else "right_child"]


def find_leaf(node: dict, row) -> dict:
    return node if "leaf_value" in node else find_leaf(select_child(node, row), row)


def leaves(node: dict) -> list[dict]:
    return (
        [node]
        if "leaf_value" in node
        else leaves(node["left_child"]) + leaves(node["right_child"])
    )


def conditional_expectation(node: dict, row, known_features: frozenset[int]) -> float:
    if "leaf_value" in node:
        return node["leaf_value"]
    if node["split_feature"] in known_features:
        return conditional_expectation(select_child(node, row), row, known_features)
    children = node["left_child"], node["right_child"]
    weighted = [
        child.get("leaf_count", child.get("internal_count"))
        * conditional_expectation(child, row, known_features)
        for child in children
    ]
    return sum(weighted) / node["internal_count"]


def shapley_values(roots: list[dict], row) -> list[float]:
    """Return each feature's exact Shapley value, computed over all subsets, followed by the base value."""
    n = len(row)
    subsets = [
        frozenset(subset)
        for size in range(n + 1)
        for subset in combinations(range(n), size)
    ]
    expectations = {
        subset: sum(conditional_expectation(root, row, subset) for root in roots)
        for subset in subsets
    }
    values = [
        sum(
            (expectations[s | {feature}] - expectations[s])
            / (n * math.comb(n - 1, len(s)))
            for s in subsets
            if feature not in s
        )
        for feature in range(n)
    ]
    return [*values, expectations[frozenset()]]


def best_cut(
    columns: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    min_rows: int,
    null_sides=(False, True),
):
    """Return (gain, feature, threshold, left mask) for the best split of a features x rows matrix, or None."""
    best_split = None
    for feature, values in enumerate(columns):
        for threshold in np.unique(values[~np.isnan(values)]):
            for nulls_left in null_sides:
                left_mask = (values <= threshold) | (np.isnan(values) & nulls_left)
                if min(left_mask.sum(), (~left_mask).sum()) >= min_rows:
                    gain = sum(
                        gradients[mask].sum() ** 2 / hessians[mask].sum()
                        for mask in (left_mask, ~left_mask)
                    )
                    if best_split is None or gain > best_split[0] * (1 + 1e-9):
                        best_split = gain, feature, threshold, left_mask
    return best_split


def fit_best_first_tree(
    columns, gradients, hessians, max_leaves: int, max_depth: float, min_rows: int
) -> np.ndarray:
    """Grow a tree leaf-wise, always splitting the highest-gain leaf, and return each row's Newton step."""

    def make_leaf(rows: np.ndarray, depth: int) -> tuple:
        split = (
            best_cut(columns[:, rows], gradients[rows], hessians[rows], min_rows)
            if depth < max_depth
            else None
        )
        gain = (
            split[0] - gradients[rows].sum() ** 2 / hessians[rows].sum() if split else 0
        )
        return gain, rows, depth, split

    leaf_nodes = [make_leaf(np.arange(columns.shape[1]), 0)]
    while len(leaf_nodes) < max_leaves and leaf_nodes[-1][0] > 1e-9:
        _, rows, depth, split = leaf_nodes.pop()
        leaf_nodes = sorted(
            [
                *leaf_nodes,
                make_leaf(rows[split[3]], depth + 1),
                make_leaf(rows[~split[3]], depth + 1),
            ],
            key=lambda leaf: leaf[0],
        )
    steps = np.zeros(columns.shape[1])
    for _, rows, _, _ in leaf_nodes:
        steps[rows] = -gradients[rows].sum() / hessians[rows].sum()
    return steps


def auc(scores, labels) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels, bool)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def log_loss(probabilities, labels) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def compute_ndcg_lambdas(groups, scores, grades, keys, k: int) -> pd.DataFrame:
    """Return each row's rank, LambdaRank gradients and Hessian over all pairs, and group NDCG, in input order."""
    df = pd.DataFrame(
        dict(
            group=groups,
            score=scores,
            grade=grades,
            key=keys,
            behind=-np.round(scores, 9),
        )
    )
    results = []
    for _, group in df.sort_values(["behind", "key"]).groupby("group"):
        position = np.arange(len(group)) + 1
        gains = 2.0**group.grade.values - 1
        score = group.score.values
        discounts = np.where(position <= k, 1 / np.log2(position + 1), 0)
        ideal_dcg = np.sort(gains)[::-1] @ discounts
        delta_ndcg = (
            np.maximum(gains[:, None] - gains, 0)
            * np.abs(discounts[:, None] - discounts)
            / (ideal_dcg or 1)
        )
        misorder_probs = 1 / (1 + np.exp(score[:, None] - score))
        lambdas = delta_ndcg * misorder_probs
        hessians = delta_ndcg * misorder_probs * (1 - misorder_probs)
        columns = dict(
            pull_up=lambdas.sum(axis=1),
            pull_down=lambdas.sum(axis=0),
            curvature=(hessians + hessians.T).sum(axis=0),
        )
        results.append(
            group.assign(
                position=position,
                ndcg=gains @ discounts / ideal_dcg if ideal_dcg else 1.0,
                **columns,
            )
        )
    return pd.concat(results).sort_index()
