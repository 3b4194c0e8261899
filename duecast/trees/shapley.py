"""Exact path-dependent TreeSHAP: a feature outside the coalition follows both branches, weighted by node counts.

This uses the value function of Lundberg, Erion and Lee (2018). Each leaf contributes a product with one factor per
feature on its path. Owen's integral (1972) gives that product's Shapley values, and since the integrand is a
polynomial, Gauss-Legendre quadrature evaluates it exactly for a whole batch of rows at once.
"""

from __future__ import annotations

import numpy as np

from duecast.trees.model import goes_right


def add_contributions(
    nodes: np.ndarray, features: np.ndarray, contributions: np.ndarray
) -> None:
    """Add a tree's SHAP values to ``contributions``, which has one row per feature, then one for the expected value."""
    # A path maps each feature to its cover (the fraction of training rows satisfying its splits) and a mask of the
    # input rows that satisfy them.
    stack: list[tuple[int, dict]] = [(0, {})]
    while stack:
        position, path = stack.pop()
        _, value, count, feature, threshold, default_left, _, left, categories = nodes[
            position
        ].item()
        if left:
            right_mask = goes_right(
                features[feature], threshold, default_left, categories
            )
            cover, on_path = path.get(feature, (1.0, True))
            for child, child_mask in ((left, ~right_mask), (left + 1, right_mask)):
                stack.append(
                    (
                        child,
                        {
                            **path,
                            feature: (
                                cover * nodes["count"][child] / count,
                                on_path & child_mask,
                            ),
                        },
                    )
                )
        elif path:
            covers, on_path = (np.array(values) for values in zip(*path.values()))
            contributions[list(path)] += _compute_path_contributions(
                value, covers, on_path
            )
            contributions[-1] += value * covers.prod()
        else:
            contributions[-1] += value


def _compute_path_contributions(
    leaf_value: float, covers: np.ndarray, on_path: np.ndarray
) -> np.ndarray:
    depth, num_rows = on_path.shape
    if 2**depth < num_rows:
        # Rows differ only in which features' splits they satisfy, so compute each bit pattern once.
        bits = np.arange(depth)[:, None]
        pattern_contributions = _compute_path_contributions(
            leaf_value, covers, (np.arange(2**depth) >> bits) & 1
        )
        return pattern_contributions.take((on_path << bits).sum(axis=0), axis=1)
    delta = on_path - covers[:, None]
    integral = np.zeros(delta.shape)
    for point, weight in zip(*np.polynomial.legendre.leggauss((depth + 1) // 2)):
        factors = covers[:, None] + delta * ((point + 1) / 2)
        integral += (weight / 2) * factors.prod(axis=0) / factors
    return leaf_value * delta * integral
