"""Task-side computations for a boosting pass. These objects are the only state serialized to each task."""

from __future__ import annotations

from collections.abc import Container, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa

from duecast.trees.batches import Batch, deterministic_uniform
from duecast.trees.dataset import PartitionedRows, get_binned_features
from duecast.trees.model import lookup_leaf_values
from duecast.trees.objectives import (
    LambdaRank,
    Objective,
    RowMetric,
    evaluate_row_metric,
)
from duecast.trees.standings import BlockRanking

# Radix selection on gradient magnitudes: the first pass reads all but the low 40 bits, and each later pass 12 more.
UNREAD_BITS, DIGIT_BITS = 40, 12
# With at most this many candidate rows left, all remaining bits are read in one pass.
SMALL_ROW_COUNT = 64


@dataclass(frozen=True, eq=False)
class ModelState:
    """The state of a model between boosting iterations.

    Attributes:
        name: Prefix of the model's aggregation keys, and name of the column holding its checkpointed scores.
        held_out: The parts of the training set excluded from fitting.
        changes: (output, weight delta, nodes) for each tree that changed since the last checkpoint.
    """

    name: str
    objective: Objective
    held_out: Sequence[int]
    constant: np.ndarray
    changes: Sequence[tuple[int, float, np.ndarray]]

    def is_fitted(self, batch: Batch) -> np.ndarray:
        return batch.cached(
            f"{self.name} is fitted",
            lambda: ~np.isin(batch["part"], self.held_out, kind="sort"),
        )

    def scores(self, batch: Batch) -> np.ndarray:
        if self.name in batch:
            scores = batch.unpacked_copy(self.name, np.float64)
        else:
            scores = self.constant[:, None] + (
                batch["start"] if "start" in batch else np.zeros(len(batch))
            )
        bins = get_binned_features(batch)
        for output, weight_delta, nodes in self.changes:
            scores[output] += lookup_leaf_values(
                nodes, bins, weight_delta * nodes["value"]
            )
        return scores

    def first_score(self, batch: Batch) -> np.ndarray:
        return self.scores(batch)[0]

    def standings(self, batch: Batch) -> BlockRanking:
        train_rows = batch.where(self.is_fitted(batch))
        return BlockRanking(
            self.name, train_rows, self.first_score(train_rows), self.objective.k
        )

    def ranking_terms(self, batch: Batch) -> pa.Table:
        scores = self.first_score(batch)
        return batch.to_table(rising=np.exp(scores), falling=np.exp(-scores)).filter(
            self.is_fitted(batch)
        )

    def label_sums(self, batch: Batch) -> Iterator[tuple[str, list]]:
        """Yield the count of labels invalid for the objective, the total training weight and weighted target sums."""
        train_rows = batch.where(self.is_fitted(batch))
        target_sums = (
            self.objective.targets(train_rows["label"]) * train_rows["weight"]
        ).sum(axis=1)
        yield self.name, [
            (~self.objective.accepts(batch["label"])).sum(),
            train_rows["weight"].sum(),
            *target_sums,
        ]


@dataclass(frozen=True, eq=False)
class Step:
    """Samples the rows for one boosting iteration and computes their gradients.

    Rows with a gradient magnitude above ``cutoff`` are always used, as is a ``tied_share`` fraction of those equal to it.
    """

    model: ModelState
    row_share: float
    stream: int
    cutoff: int | None = None
    tied_share: float = 0.0

    @property
    def tree_names(self) -> list[str]:
        return [
            f"{self.model.name} tree {output}"
            for output in range(self.model.objective.outputs)
        ]

    def sample_weights(self, batch: Batch) -> np.ndarray:
        weights = (
            1.0
            if self.row_share == 1
            else 1.0
            * (deterministic_uniform(batch["row_id"], self.stream) < self.row_share)
        )
        if self.cutoff is not None:
            tie_breaker = (
                deterministic_uniform(batch["row_id"], self.stream + 1)
                < self.tied_share
            )
            is_top_gradient = self._gradient_sizes(batch) + tie_breaker > self.cutoff
            weights = np.where(is_top_gradient, 1.0, weights / self.row_share)
        return weights * self.model.is_fitted(batch)

    def keeping_top(self, fraction: float, rows: PartitionedRows) -> Step:
        """Return this step with the exact cutoff for the top ``fraction`` of training rows, using radix selection."""
        prefix = 0
        prefix_shift = 63
        shift = UNREAD_BITS
        remaining = None
        while prefix_shift:
            counts_by_page = rows.sum(
                partial(self._level_counts, prefix, prefix_shift, shift)
            )
            if not counts_by_page:
                return self
            pages = sorted(map(int, counts_by_page), reverse=True)
            counts = np.concatenate([counts_by_page[str(page)][::-1] for page in pages])
            remaining = fraction * counts.sum() if remaining is None else remaining
            bucket = int(np.searchsorted(np.cumsum(counts), remaining))
            page, offset_from_top = divmod(bucket, 1 << DIGIT_BITS)
            prefix = (pages[page] + 1 << DIGIT_BITS) - 1 - offset_from_top
            prefix_shift = shift
            remaining -= counts[:bucket].sum()
            shift = (
                0 if counts[bucket] <= SMALL_ROW_COUNT else max(shift - DIGIT_BITS, 0)
            )
        return replace(self, cutoff=prefix, tied_share=remaining / counts[bucket])

    def _level_counts(
        self, prefix: int, prefix_shift: int, shift: int, batch: Batch
    ) -> Iterator[tuple]:
        """Yield, per non-empty page, a next-digit histogram of training rows whose magnitudes start with ``prefix``."""
        magnitudes = self._gradient_sizes(batch)[self.model.is_fitted(batch)]
        pages, digits = np.divmod(
            magnitudes[magnitudes >> prefix_shift == prefix] >> shift, 1 << DIGIT_BITS
        )
        for page in np.unique(pages):
            yield str(page), np.bincount(
                digits[pages == page], minlength=1 << DIGIT_BITS
            )

    def _gradient_sizes(self, batch: Batch) -> np.ndarray:
        """Return the gradient magnitudes with their bits reinterpreted as int64, which preserves their order."""
        gradients, _ = self.model.objective.derivatives(self.model.scores(batch), batch)
        return np.abs(gradients * batch["weight"]).sum(axis=0).view(np.int64)

    def tree_inputs(
        self, batch: Batch, requested_trees: Container[str]
    ) -> Iterator[tuple]:
        if not any(name in requested_trees for name in self.tree_names):
            return
        weights = self.sample_weights(batch)
        is_sampled, model = weights > 0, self.model
        rows = batch.where(is_sampled)
        weights = weights[is_sampled] * rows["weight"]
        if isinstance(model.objective, LambdaRank):
            derivatives_by_output = [
                model.standings(batch).derivatives()[
                    :, is_sampled[model.is_fitted(batch)]
                ]
            ]
        else:
            derivatives_by_output = model.objective.derivatives_by_output(
                model.scores(rows), rows
            )
        is_weighted = (weights != 1).any()
        for name, derivatives in zip(self.tree_names, derivatives_by_output):
            if name in requested_trees:
                yield name, get_binned_features(rows), *[
                    values * weights if is_weighted else values
                    for values in derivatives
                ]


@dataclass(frozen=True, eq=False)
class MetricAggregator:
    """Aggregates row metrics per dataset. Each dataset maps to a part of the training set, or None for the training rows."""

    model: ModelState
    datasets: Mapping[str, int | None]
    metrics: Sequence[RowMetric]

    def sums(self, batch: Batch) -> Iterator[tuple[str, list]]:
        for dataset, part in self.datasets.items():
            rows = batch.where(
                self.model.is_fitted(batch) if part is None else batch["part"] == part
            )
            if len(rows):
                predictions = self.model.objective.predictions(self.model.scores(rows))
                values = [
                    evaluate_row_metric(metric, rows["label"], predictions)
                    for metric in self.metrics
                ]
                yield self._key(dataset), [
                    (rows["weight"] * value).sum() for value in (1, *values)
                ]

    def scorings(self, batch: Batch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each dataset's index with the labels and first-output scores of its rows."""
        scores = self.model.first_score(batch)
        for dataset_index, part in enumerate(self.datasets.values()):
            rows = np.flatnonzero(
                self.model.is_fitted(batch) if part is None else batch["part"] == part
            )
            yield dataset_index, batch["label"][rows], scores[rows]

    def read(self, sums: Mapping[str, np.ndarray], dataset: str) -> dict[str, float]:
        """Return each metric's value from the ``sums`` of all batches, or an empty dict if the dataset has no rows."""
        total_weight, *totals = sums.get(self._key(dataset), [0])
        return {
            metric.name: total / total_weight
            for metric, total in zip(self.metrics, totals)
            if total_weight
        }

    def _key(self, dataset: str) -> str:
        return f"{self.model.name} metrics {dataset}"
