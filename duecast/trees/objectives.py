"""Training objectives and the evaluation metrics recorded during training.

Scores, gradients and hessians are outputs x rows matrices; labels and losses have one entry per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from duecast.operators.metrics import MIN_PROBABILITY
from duecast.trees.batches import Batch

Derivatives = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class RowMetric:
    """The weighted mean of ``per_row(labels, predictions)``, computed during the training passes."""

    name: str
    per_row: Callable[[np.ndarray, np.ndarray], np.ndarray]
    higher_better: bool = False


@dataclass(frozen=True)
class TableMetric:
    """A metric computed over a whole DataFrame, such as AUC.

    ``measure(scored_df, keys)`` aggregates (row_id, group, label, score) rows into (keys, metric_value).
    The optional ``of_scorings`` computes the same metric directly from score arrays, like ``auc_of_scorings``.
    """

    name: str
    measure: Callable[[DataFrame, Sequence[str]], DataFrame]
    higher_better: bool = True
    of_scorings: Callable[..., dict[int, float]] | None = None


class Objective:
    """Base class for objectives. Defaults to one output, an initial score of 0 and raw scores as predictions."""

    name = "custom"
    metric: RowMetric | None = None

    def __init__(self, outputs: int = 1) -> None:
        self.outputs = outputs

    def derivatives(self, scores: np.ndarray, batch: Batch) -> Derivatives:
        raise NotImplementedError

    def derivatives_by_output(
        self, scores: np.ndarray, batch: Batch
    ) -> Iterable[Derivatives]:
        """Yield the gradients and hessians of each output in turn. May overwrite ``scores``."""
        return zip(*self.derivatives(scores, batch))

    def predictions(self, scores: np.ndarray) -> np.ndarray:
        return scores

    def accepts(self, labels: np.ndarray) -> np.ndarray:
        return np.isfinite(labels)

    def targets(self, labels: np.ndarray) -> np.ndarray:
        """Convert labels to target values for each output."""
        return labels[None]

    def best_constant(self, mean_targets: np.ndarray) -> np.ndarray:
        """Return the initial raw scores for boosting."""
        return np.zeros(self.outputs)


class SquaredError(Objective):
    name = "regression"
    metric = RowMetric("l2", lambda labels, predictions: (predictions - labels) ** 2)

    def derivatives(self, scores, batch):
        return scores - batch["label"], np.ones_like(scores)

    def best_constant(self, mean_targets):
        return mean_targets


class BinaryLogLoss(Objective):
    name = "binary"
    metric = RowMetric(
        "binary_logloss",
        lambda labels, probs: _neg_log_prob(np.where(labels == 1, probs, 1 - probs)),
    )

    def derivatives(self, scores, batch):
        probs = self.predictions(scores)
        return probs - self.targets(batch["label"]), probs * (1 - probs)

    def predictions(self, scores):
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-scores))

    def accepts(self, labels):
        return np.isin(labels, np.arange(max(self.outputs, 2)))

    def best_constant(self, mean_targets):
        return _neg_log_prob(1 - mean_targets) - _neg_log_prob(mean_targets)


class OneVsAll(BinaryLogLoss):
    """One independent binary classifier per class. Labels range from 0 to ``outputs`` - 1."""

    name = "multiclassova"
    metric = RowMetric(
        "multi_logloss",
        lambda labels, probs: _neg_log_prob(
            probs[labels.astype(int), np.arange(len(labels))]
        ),
    )

    def targets(self, labels):
        return np.arange(self.outputs)[:, None] == labels


class Softmax(OneVsAll):
    """Multiclass log loss with class probabilities that sum to 1 (Friedman 2001, algorithm 6)."""

    name = "multiclass"

    def derivatives(self, scores, batch):
        gradients, hessians = super().derivatives(scores, batch)
        return gradients, hessians * (self.outputs / (self.outputs - 1))

    def derivatives_by_output(self, scores, batch):
        scores -= scores.max(axis=0)
        exp_sum = np.exp(scores, out=scores).sum(axis=0)
        for output, probs in enumerate(scores):
            probs /= exp_sum
            hessian = 1 - probs
            hessian *= probs
            hessian *= self.outputs / (self.outputs - 1)
            probs[np.flatnonzero(batch["label"] == output)] -= 1
            yield probs, hessian

    def predictions(self, scores):
        probs = np.subtract(scores, scores.max(axis=0), dtype=np.float64)
        probs /= np.exp(probs, out=probs).sum(axis=0)
        return probs

    def best_constant(self, mean_targets):
        return -_neg_log_prob(mean_targets)


class CustomObjective(Objective):
    """A user-defined loss. ``derive(labels, raw_scores)`` returns gradients and hessians shaped like the scores.

    For single-output models, the scores are passed as a 1-D array.
    """

    def __init__(
        self, derive: Callable[[np.ndarray, np.ndarray], Derivatives], outputs: int = 1
    ) -> None:
        super().__init__(outputs)
        self.derive = derive

    def derivatives(self, scores, batch):
        return np.atleast_2d(
            *self.derive(batch["label"], scores[0] if self.outputs == 1 else scores)
        )


class PairwiseRanking(Objective):
    """Sums exp(less relevant score - more relevant score) over all pairs in a group (Freund et al. 2003).

    The term factorizes, so each row only needs the sum of exp(score) over lower relevance grades and of
    exp(-score) over higher ones. All pairs contribute without being materialized, and a group may span any number
    of tasks. Each group's loss is divided by its size so that the largest group does not dominate.
    """

    name = "ranking"

    def rivals(self, partial_sums_df: DataFrame) -> DataFrame:
        """Return the sums over lower and higher grades per (group, label), as ``below`` and ``above``.

        The input holds partial aggregates: ``rows`` (count), ``rising`` (sum of exp(score)) and ``falling``
        (sum of exp(-score)).
        """
        agg_exprs = [F.sum(name).alias(name) for name in ("rows", "rising", "falling")]
        grade_totals_df = partial_sums_df.groupBy("group", "label").agg(*agg_exprs)
        window = Window.partitionBy("group").orderBy("label")
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        group_size = F.sum("rows").over(window.rowsBetween(start, end))
        return grade_totals_df.select(
            "group",
            "label",
            (
                zeroifnull(F.sum("rising").over(window.rowsBetween(start, -1)))
                / group_size
            ).alias("below"),
            (
                zeroifnull(F.sum("falling").over(window.rowsBetween(1, end)))
                / group_size
            ).alias("above"),
        )

    def derivatives(self, scores, batch):
        loss_vs_lower = np.exp(-scores) * batch["below"]
        loss_vs_higher = np.exp(scores) * batch["above"]
        return loss_vs_higher - loss_vs_lower, loss_vs_higher + loss_vs_lower


class LambdaRank(Objective):
    """Weights each pair's gradient by the change in the group's NDCG at ``k`` from swapping the pair (Burges 2010).

    A row's derivatives depend on its entire group, so they are computed by ``BlockRanking``.
    """

    name = "lambdarank"

    def __init__(self, outputs: int = 1, k: int = 10) -> None:
        super().__init__(outputs)
        self.k = k


BINARY_ERROR = RowMetric(
    "binary_error", lambda labels, probs: (probs > 0.5) != (labels == 1)
)
MULTI_ERROR = RowMetric(
    "multi_error", lambda labels, probs: probs.argmax(axis=0) != labels
)


def get_objective(name: str, num_class: int) -> Objective:
    """Instantiate a saved model's objective by name."""
    for objective_cls in (
        Objective,
        SquaredError,
        BinaryLogLoss,
        OneVsAll,
        Softmax,
        PairwiseRanking,
        LambdaRank,
    ):
        if objective_cls.name == name:
            return objective_cls(num_class)
    raise ValueError(f"unknown objective {name!r}")


def evaluate_row_metric(
    metric: RowMetric, labels: np.ndarray, predictions: np.ndarray
) -> np.ndarray:
    """Evaluate a metric per row, passing predictions as a 1-D array for single-output models."""
    return metric.per_row(
        labels, predictions[0] if len(predictions) == 1 else predictions
    )


def _neg_log_prob(probs: np.ndarray) -> np.ndarray:
    return -np.log(np.maximum(probs, MIN_PROBABILITY))
