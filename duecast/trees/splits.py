"""Executor-side split finding: aggregate leaf histograms and find each leaf's best split."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from duecast.trees.batches import deterministic_uniform
from duecast.trees.model import pack_codes, find_leaf_positions
from duecast.trees.settings import TreeSettings
from duecast.trees.sparse import SparseFeatureMatrix

GRADIENT, HESSIAN, ROWS = range(3)

# Gains below this fraction of the unsplit node's score are floating-point noise.
NOISE_TOLERANCE = 1e-10
# Gains this close to the best are treated as ties, so the first of several equivalent splits is always chosen.
TIE_TOLERANCE = 1e-9
# Dense bins use a faster summation that loses a few digits of precision.
BIN_TIE_TOLERANCE = 1e-6
NO_PARENT = -1
# Up to this many leaves, filtering the rows once per leaf is faster than a per-row lookup.
SMALL_LEAF_COUNT = 8


class SplitResult(NamedTuple):
    """A leaf's best split. ``values`` and ``rows`` cover the leaf and its children; zero gain means no split."""

    values: list[float]
    rows: list[float]
    gain: float = 0.0
    feature: int = 0
    bin: int = 0
    default_left: bool = False
    members: bytes = b""


class TreeLevel(NamedTuple):
    """A partially grown tree and the leaves to evaluate next.

    Uses histogram subtraction: only the smaller sibling is ``summed``, and the other is the parent minus that one.
    For each evaluated leaf, ``sources`` holds the index of a summed leaf. ``parents`` holds ``NO_PARENT`` if it is that
    leaf, or else its parent's index among the leaves evaluated in the previous pass. ``limits`` bound its value.
    """

    nodes: np.ndarray
    summed: list[int]
    sources: np.ndarray
    parents: np.ndarray
    limits: np.ndarray
    is_last: bool


@dataclass(frozen=True, eq=False)
class SplitSearch:
    """Split search for one tree level over a subset of features. Each leaf's histogram has ``width`` cells."""

    settings: TreeSettings
    level: TreeLevel
    width: int

    @property
    def cells(self) -> int:
        return len(self.level.summed) * self.width

    def histograms(
        self,
        bins: np.ndarray | SparseFeatureMatrix,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> np.ndarray:
        """Return a batch's gradient sums, hessian sums and row counts, each laid out as summed leaves x cells."""
        raise NotImplementedError

    def finish(
        self, sums: np.ndarray, previous_histograms: np.ndarray | None
    ) -> tuple[list[tuple], np.ndarray]:
        """Return each evaluated leaf's ``SplitResult`` and histogram, from the global ``sums`` and previous pass."""
        histograms = sums.reshape(3, -1, self.width)[:, self.level.sources]
        parents = self.level.parents
        if (is_derived := parents != NO_PARENT).any():
            difference = (
                previous_histograms.reshape(3, -1, self.width)[:, parents[is_derived]]
                - histograms[:, is_derived]
            )
            histograms[:, is_derived] = difference * (difference[ROWS] > 0)
        return list(map(tuple, self._best_splits(histograms))), histograms

    def _best_splits(self, histograms: np.ndarray) -> list[SplitResult]:
        raise NotImplementedError

    def _slots(self, bins: np.ndarray | SparseFeatureMatrix) -> np.ndarray:
        """Return the histogram offset of each row's leaf, or -1 if that leaf is not summed."""
        offsets = np.full(len(self.level.nodes), -1)
        offsets[self.level.summed] = np.arange(len(self.level.summed)) * self.width
        return offsets.take(find_leaf_positions(self.level.nodes, bins))

    def _gains(self, left: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return a leaves x candidates matrix of split gains, with 0 for invalid splits."""
        settings = self.settings
        right = totals - left
        parent_score = self._saved(totals)
        gains = self._saved(left) + self._saved(right) - parent_score
        is_valid = gains > settings.min_gain + NOISE_TOLERANCE * np.abs(parent_score)
        for side in (left, right):
            is_valid &= (side[ROWS] >= settings.min_leaf_rows) & (
                side[HESSIAN] >= settings.min_leaf_hessian
            )
        return gains * is_valid

    def _choose(
        self, gains: np.ndarray, left: np.ndarray, totals: np.ndarray, tolerance: float
    ) -> list[tuple[int, SplitResult]]:
        """Return each leaf's best candidate index (the first on ties) and a result without the split condition."""
        if not gains.size:
            return [
                (0, SplitResult(*leaf_stats))
                for leaf_stats in zip(
                    self._value(totals).tolist(), totals[ROWS].tolist()
                )
            ]
        leaves = np.arange(len(gains))
        best = (gains >= gains.max(axis=1, keepdims=True) * (1 - tolerance)).argmax(
            axis=1
        )
        best_left = left[:, leaves, best, None]
        node_sums = np.concatenate([totals, best_left, totals - best_left], axis=2)
        splits = zip(
            best.tolist(),
            self._value(node_sums).tolist(),
            node_sums[ROWS].tolist(),
            gains[leaves, best].tolist(),
        )
        # Missing values default to the larger child, unless the node saw missing values in training.
        return [
            (
                index,
                SplitResult(values, counts, gain, default_left=counts[1] >= counts[2]),
            )
            for index, values, counts, gain in splits
        ]

    def _value(self, sums: np.ndarray) -> np.ndarray:
        """Return the optimal leaf value, clipped to the level's limits."""
        gradient, hessian = self._penalised(sums)
        return np.clip(
            -gradient / hessian, self.level.limits[:, :1], self.level.limits[:, 1:]
        )

    def _saved(self, sums: np.ndarray) -> np.ndarray:
        """Return twice the loss reduction achieved by the optimal leaf value."""
        gradient, hessian = self._penalised(sums)
        if np.isinf(self.level.limits).all():
            return gradient * gradient / hessian
        value = self._value(sums)
        return -value * (2 * gradient + hessian * value)

    def _penalised(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gradient, l1 = sums[GRADIENT], self.settings.l1
        soft_thresholded = gradient - gradient.clip(-l1, l1) if l1 else gradient
        return soft_thresholded, np.maximum(sums[HESSIAN] + self.settings.l2, 1e-15)


class _SplitCandidates(NamedTuple):
    """Candidate splits for several nodes. ``left`` holds the left child's three sums, each as nodes x candidates."""

    features: np.ndarray
    bins: np.ndarray
    takes_missing: np.ndarray
    left: np.ndarray


@dataclass(frozen=True, eq=False)
class BinSearch(SplitSearch):
    """Split search over dense features. A cell is one bin or category; ``bounds`` holds each feature's start offset."""

    features: np.ndarray
    bounds: np.ndarray
    directions: np.ndarray
    gain_factors: np.ndarray
    categorical: list[int]

    def histograms(self, bins, gradients, hessians):
        rows, offsets = (
            self._summed_rows(bins) if len(self.level.nodes) > 1 else (None, None)
        )
        if rows is not None:
            gradients = gradients.take(rows, mode="wrap")
            hessians = hessians.take(rows, mode="wrap")
        # Pack all three sums into one complex scatter-add. The real part holds the gradient and the imaginary part
        # holds the hessian plus a unit larger than any hessian sum, so multiples of that unit give the row count.
        count_unit = 2.0 ** math.frexp(4 * np.abs(hessians).sum())[1]
        packed = np.empty(len(gradients), complex)
        sums = np.zeros(self.cells, complex)
        packed.real = gradients
        np.add(hessians, count_unit, out=packed.imag)
        for start, feature in zip(self.bounds.tolist(), self.features.tolist()):
            cells = (
                bins[feature] if rows is None else bins[feature].take(rows, mode="wrap")
            )
            np.add.at(
                sums[start:], cells if offsets is None else cells + offsets, packed
            )
        counts = np.rint(sums.imag / count_unit)
        return np.concatenate([sums.real, sums.imag - counts * count_unit, counts])

    def _summed_rows(
        self, bins: np.ndarray | SparseFeatureMatrix
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the row indices in the summed leaves and, if there are several leaves, each row's histogram offset."""
        nodes = self.level.nodes
        summed_leaves = self.level.summed
        if len(summed_leaves) > SMALL_LEAF_COUNT:
            offsets = self._slots(bins)
            rows = np.flatnonzero(offsets >= 0)
            return rows, offsets[rows]
        leaf_positions = find_leaf_positions(nodes, bins)
        rows_by_leaf = [
            np.flatnonzero(leaf_positions == leaf) for leaf in summed_leaves
        ]
        if len(summed_leaves) == 1:
            return rows_by_leaf[0], None
        leaf_offsets = np.arange(
            0, self.cells, self.width, dtype=np.min_scalar_type(self.cells)
        )
        return np.concatenate(rows_by_leaf), leaf_offsets.repeat(
            list(map(len, rows_by_leaf))
        )

    def _best_splits(self, histograms):
        totals = histograms[:, :, : self.bounds[1]].sum(axis=2, keepdims=True)
        histograms = histograms.copy() if self.categorical else histograms
        sorted_codes = {
            feature: self._order_categories(histograms, feature)
            for feature in self.categorical
        }
        candidates = self._cuts(histograms)
        gains = (
            self._gains(candidates.left, totals)
            * self.gain_factors[candidates.features]
        )
        if self.directions.any():
            gains *= (
                self.directions[candidates.features]
                * (self._value(totals - candidates.left) - self._value(candidates.left))
                >= 0
            )

        def add_split_condition(
            leaf: int, index: int, split: SplitResult
        ) -> SplitResult:
            feature = int(candidates.features[index])
            bin_index = int(candidates.bins[index])
            if histograms[ROWS, leaf, self.bounds[feature]]:
                split = split._replace(
                    default_left=bool(candidates.takes_missing[index])
                )
            categories = (
                pack_codes(sorted_codes[feature][leaf, :bin_index])
                if feature in sorted_codes
                else b""
            )
            return split._replace(
                feature=int(self.features[feature]), bin=bin_index, members=categories
            )

        best_splits = enumerate(
            self._choose(gains, candidates.left, totals, BIN_TIE_TOLERANCE)
        )
        return [
            add_split_condition(leaf, index, split) if split.gain > 0 else split
            for leaf, (index, split) in best_splits
        ]

    def _order_categories(self, histograms: np.ndarray, feature: int) -> np.ndarray:
        """Sort each leaf's cells in place by Newton step, since the optimal category set is a prefix (Fisher 1958)."""
        cells = histograms[:, :, self.bounds[feature] + 1 : self.bounds[feature + 1]]
        hessians = np.maximum(cells[HESSIAN] + self.settings.category_smoothing, 1e-15)
        codes = np.argsort(
            np.where(cells[ROWS] > 0, cells[GRADIENT] / hessians, np.inf),
            axis=1,
            kind="stable",
        )
        cells[:] = np.take_along_axis(cells, codes[None], axis=2)
        return codes

    def _cuts(self, histograms: np.ndarray) -> _SplitCandidates:
        """Enumerate a candidate split after each non-empty bin, trying any missing values on both sides."""
        starts = self.bounds[:-1]
        feature_by_cell = np.repeat(np.arange(len(starts)), np.diff(self.bounds))
        cumulative = np.cumsum(histograms, axis=2)
        missing = histograms[:, :, starts]
        has_values = histograms[ROWS].any(axis=0)
        has_values[starts] = False
        missing_right = np.flatnonzero(has_values)
        missing_left = missing_right[
            missing[ROWS].any(axis=0)[feature_by_cell[missing_right]]
        ]

        cells = np.concatenate([missing_right, missing_left])
        features = feature_by_cell[cells]
        default_left = np.arange(len(cells)) >= len(missing_right)
        left = cumulative.take(cells, axis=2) - cumulative.take(
            starts[features], axis=2
        )
        left[:, :, len(missing_right) :] += missing.take(
            feature_by_cell[missing_left], axis=2
        )
        return _SplitCandidates(features, cells - starts[features], default_left, left)


@dataclass(frozen=True, eq=False)
class IndicatorSplitSearch(SplitSearch):
    """Split search over one page of sparse indicators, starting at position ``first`` (feature ``first_feature``).

    A leaf's first cell sums all its rows, and each other cell sums the rows where one indicator is active. Only nonzero
    entries are read; sums for inactive rows come from subtraction. ``stream`` seeds the tree's feature sampling.
    """

    first: int
    first_feature: int
    stream: int

    def histograms(self, bins, gradients, hessians):
        offsets, (active_rows, indicators) = self._slots(bins), bins.ones(
            self.first, self.width - 1
        )
        rows = np.flatnonzero(offsets >= 0)
        in_summed_leaf = offsets[active_rows] >= 0
        active_rows = active_rows[in_summed_leaf]
        cells = np.concatenate(
            [offsets[rows], offsets[active_rows] + indicators[in_summed_leaf] + 1]
        )
        rows = np.concatenate([rows, active_rows])
        row_stats = gradients[rows], hessians[rows], np.ones(len(rows))
        return np.concatenate(
            [np.bincount(cells, stat, self.cells) for stat in row_stats],
            dtype=np.float64,
        )

    def _best_splits(self, histograms):
        totals = histograms[:, :, :1]
        active_sums = histograms[:, :, 1:]
        candidates = np.flatnonzero(
            (active_sums[ROWS] >= self.settings.min_leaf_rows).any(axis=0)
        )
        candidates = candidates[
            deterministic_uniform(candidates + self.first, self.stream)
            < self.settings.feature_share
        ]
        inactive_sums = totals - active_sums.take(candidates, axis=2)
        return [
            (
                split._replace(
                    feature=self.first_feature + int(candidates[index]), bin=1
                )
                if split.gain > 0
                else split
            )
            for index, split in self._choose(
                self._gains(inactive_sums, totals), inactive_sums, totals, TIE_TOLERANCE
            )
        ]
