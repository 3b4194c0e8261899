"""Hyperparameters for binning, tree growth, sampling and early stopping."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

Schedule = Sequence[float] | Callable[[int], float]

MAX_BINS = 255


@dataclass(frozen=True)
class BinningSettings:
    """Settings for discretizing features into bins, whose edges are the candidate split points.

    Attributes:
        sample_rows: If set, bin edges are fitted on a sample of about this many rows. Values absent from the
            sample may be lost.
        categorical: Features whose values are unordered, zero-based category codes. Each code gets its own bin
            regardless of cardinality, and splits partition the codes into sets.
    """

    max_bins: int = MAX_BINS
    sample_rows: int | None = None
    categorical: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not 2 <= self.max_bins <= MAX_BINS:
            raise ValueError(f"max_bins must be 2 to {MAX_BINS}")


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of a gradient-boosted model or a random forest.

    Attributes:
        iterations: Maximum number of trees per output.
        patience: Stop early once any metric on any validation set has not improved for this many iterations.
        first_metric_only: Use only the first metric for early stopping.
        max_leaves: Maximum number of leaves per tree. Leaves are split best-first.
        l1, l2: Regularization penalties on leaf values.
        category_smoothing: Categories are sorted by gradient / (hessian + category_smoothing), which keeps rare
            ones away from the extremes. With 0, the candidate splits include the optimal category set.
        max_step: Maximum leaf value before the learning rate is applied.
        row_share: Fraction of rows used per iteration, resampled every ``resample_every`` iterations.
        feature_share: Fraction of features sampled per tree.
        top_gradient_share: If above 0, enables gradient-based one-side sampling (GOSS). This fraction of rows with
            the largest gradients is always used, and ``row_share`` of the rest is sampled and upweighted to compensate.
        dropout: Probability of dropping an earlier iteration while fitting a new one.
        directions: Monotonic constraint per feature: 1 for a non-decreasing score, -1 for a non-increasing one.
        gain_factors: Split gain multiplier per feature. Values below 1 penalize the feature.
        schedules: Per-iteration values by setting name, as a list or a function of the 1-based iteration.
    """

    iterations: int = 100
    patience: int | None = None
    first_metric_only: bool = False
    binning: BinningSettings = BinningSettings()
    learning_rate: float = 0.1
    max_depth: int | None = None
    max_leaves: int = 31
    min_leaf_rows: int = 20
    min_leaf_hessian: float = 1e-3
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    category_smoothing: float = 10.0
    max_step: float = math.inf
    row_share: float = 1.0
    resample_every: int = 1
    feature_share: float = 1.0
    top_gradient_share: float = 0.0
    dropout: float = 0.0
    directions: Mapping[str, int] = field(default_factory=dict)
    gain_factors: Mapping[str, float] = field(default_factory=dict)
    schedules: Mapping[str, Schedule] = field(default_factory=dict)
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                self.iterations,
                self.min_leaf_rows,
                self.resample_every,
                self.max_leaves - 1,
            )
            < 1
        ):
            raise ValueError(
                "iterations, min_leaf_rows and resample_every must be positive, max_leaves at least 2"
            )
        if not (0 < self.row_share <= 1 and 0 < self.feature_share <= 1):
            raise ValueError(
                "row_share and feature_share must be above 0 and at most 1"
            )
        if not (0 <= self.dropout < 1 and 0 <= self.top_gradient_share < 1):
            raise ValueError(
                "dropout and top_gradient_share must be at least 0 and below 1"
            )
        if self.dropout and self.patience:
            raise ValueError(
                "dropout reweights earlier trees, so there is no best iteration to stop at"
            )
        for name, schedule in self.schedules.items():
            if not callable(schedule) and len(schedule) != self.iterations:
                raise ValueError(
                    f"the schedule of {name} needs one value per iteration"
                )

    def at(self, iteration: int) -> TreeSettings:
        """Return the settings with all schedules resolved for ``iteration``."""
        return replace(
            self,
            **{
                name: get_schedule_value(schedule, iteration)
                for name, schedule in self.schedules.items()
            },
        )


def get_schedule_value(schedule: Schedule, iteration: int) -> float:
    return schedule(iteration) if callable(schedule) else schedule[iteration - 1]
