"""Exact split search: every distinct value is a candidate threshold, even if a feature has one per row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    var_pop,
)

from duecast.features.vectors import feature_vector
from duecast.functions import ColumnOrName, as_column
from duecast.functions.aggregates import row_count
from duecast.functions.arrays import string_array_literal
from duecast.operators.running import SLICE_COLUMN, with_running_totals, slice_by_range
from duecast.sources.schemas import ID, NUMBER, build_schema
from duecast.trees.batches import Batch, map_batches, sum_by_keys
from duecast.trees.dataset import TrainingSet, get_binned_features
from duecast.trees.settings import MAX_BINS

# Gains within this relative tolerance are treated as tied.
TIE = 1e-9
# A bin with more rows than this is searched in range slices instead of a single window partition.
WINDOW_ROWS = 100_000

_BIN = ["position", "rows_before"]
_VALUE_SUMS = build_schema(
    position=ID,
    rows_before=NUMBER,
    sum_before=NUMBER,
    value=NUMBER,
    rows=ID,
    sum=NUMBER,
)


class Stump(NamedTuple):
    iteration: int
    feature: str
    threshold: float
    left_value: float
    right_value: float
    mse: float


def find_best_binary_splits(
    df: DataFrame,
    features: Sequence[str],
    label: ColumnOrName,
    min_rows: int = 20,
    min_hessian: float = 1e-3,
) -> DataFrame:
    """Return each feature's threshold and null direction that maximize the log-loss gain on a 0/1 label."""
    is_null = col("value").isNull()
    is_positive = col("label") == 1
    count_conditions = {
        "rows": ~is_null,
        "ones": ~is_null & is_positive,
        "null_rows": is_null,
        "null_ones": is_null & is_positive,
    }
    exploded_features = posexplode(feature_vector(df, features)).alias(
        "position", "value"
    )
    value_counts_df = (
        df.select(as_column(label).alias("label"), exploded_features)
        .groupBy("position", "value")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    candidates_df = with_running_totals(
        slice_by_range(value_counts_df, ["position", "value"]),
        ["position"],
        ["value"],
        list(count_conditions),
    )

    nulls_left = col("nulls_left").cast("int")
    rows, positives = (
        col(f"{name}_total") + col(f"null_{name}_total") for name in ("rows", "ones")
    )
    left_rows, left_positives = (
        col(f"{name}_running") + nulls_left * col(f"null_{name}_total")
        for name in ("rows", "ones")
    )
    right_rows = rows - left_rows
    mean = positives / rows
    hessian = mean * (1 - mean)
    smaller_child_rows = least(left_rows, right_rows)
    # The left and right gradient sums cancel out, so their squares are equal.
    gain = try_divide(
        F.pow(left_rows * mean - left_positives, 2) * rows,
        hessian * left_rows * right_rows,
    )
    valid_df = (
        candidates_df.withColumn("nulls_left", explode(lit([False, True])))
        .where(
            (smaller_child_rows >= min_rows)
            & (smaller_child_rows * hessian >= min_hessian)
        )
        .withColumns({"gain": gain, "left_rows": left_rows, "right_rows": right_rows})
    )
    near_best_df = _filter_near_best_splits(
        _filter_near_best_splits(valid_df, ["position", SLICE_COLUMN]), ["position"]
    )
    split_struct = struct(
        col("value").alias("threshold"), "nulls_left", "gain", "left_rows", "right_rows"
    )
    best_df = near_best_df.groupBy("position").agg(F.min(split_struct).alias("best"))
    return best_df.select(
        string_array_literal(features)[col("position")].alias("feature"), "best.*"
    )


def fit_stumps(
    df: DataFrame,
    features: Sequence[str],
    label: ColumnOrName,
    iterations: int,
    learning_rate: float,
    min_rows: int = 20,
) -> list[Stump]:
    """Fit boosted decision stumps with squared error loss, starting from the mean label. Nulls go right.

    Ties are broken by feature name, then by the lower threshold. Each iteration first uses a histogram to
    bound the gain within every quantile bin; only the few bins that could contain the best split are then
    shuffled and searched exhaustively.
    """
    features, stumps = sorted(features), []
    num_rows, mean, variance = df.agg(row_count(), avg(label), var_pop(label)).first()
    if not num_rows:
        return stumps
    with TrainingSet(df, features, label, keep_values=True) as dataset:
        for iteration in range(1, iterations + 1):
            split = _StumpSearch(
                features, mean, tuple(stumps), num_rows, min_rows
            ).best_cut(dataset)
            if split is None:
                break
            left_value, right_value = (
                learning_rate * split.sum / split.rows,
                learning_rate * -split.sum / (num_rows - split.rows),
            )
            variance -= learning_rate * (2 - learning_rate) * split.gain / num_rows
            stumps.append(
                Stump(
                    iteration,
                    features[split.position],
                    split.value,
                    left_value,
                    right_value,
                    variance,
                )
            )
    return stumps


@dataclass(frozen=True)
class _StumpSearch:
    """The split search for one boosting iteration.

    Residuals always sum to 0, so the left side's ``rows`` and ``sum`` fully describe a split.
    """

    features: list[str]
    mean: float
    earlier: tuple[Stump, ...]
    total: int
    min_rows: int

    def best_cut(self, dataset: TrainingSet) -> Row | None:
        rows, positive_sum, negative_sum = (
            dataset.sum(self.histogram)["bins"]
            .reshape(len(self.features), 3, -1)
            .swapaxes(0, 1)
        )
        rows_before, sum_before = (
            per_bin.cumsum(axis=1) - per_bin
            for per_bin in (rows, positive_sum + negative_sum)
        )
        min_left_rows = np.maximum(rows_before + 1, self.min_rows)
        max_left_rows = np.minimum(rows_before + rows, self.total - self.min_rows)
        is_open = min_left_rows <= max_left_rows
        if not is_open.any():
            return None

        # The gain at a bin's upper edge is exact. Within a bin, the left sum can change by at most the sum of the
        # bin's positive or negative residuals, which gives an upper bound on the gain.
        is_valid_edge = is_open & (max_left_rows == rows_before + rows)
        best_edge_gain = self.gain(
            max_left_rows[is_valid_edge],
            (sum_before + positive_sum + negative_sum)[is_valid_edge],
        ).max(initial=0)
        max_abs_sum = np.maximum(
            np.abs(sum_before + positive_sum), np.abs(sum_before + negative_sum)
        )[is_open]
        upper_bounds = np.maximum(
            self.gain(min_left_rows[is_open], max_abs_sum),
            self.gain(max_left_rows[is_open], max_abs_sum),
        )
        is_open[is_open] = upper_bounds >= best_edge_gain * (1 - 2 * TIE)

        values = self.values_in(dataset, is_open, rows_before, sum_before)
        candidates = self.leading_cuts(
            _running_totals_within_bins(values, rows[is_open].max())
        ).collect()
        max_gain = max((split.gain for split in candidates), default=0)
        return min(
            (split for split in candidates if split.gain >= max_gain * (1 - TIE)),
            default=None,
        )

    def values_in(
        self,
        dataset: TrainingSet,
        is_open: np.ndarray,
        rows_before: np.ndarray,
        sum_before: np.ndarray,
    ) -> DataFrame:
        """Return per-batch row counts and residual sums for each value in the candidate bins (``is_open``).

        Each row also includes the totals of the preceding bins.
        """

        def sum_by_value(batch: Batch) -> pa.Table:
            positions, row_indices = np.nonzero(
                [
                    mask.take(bins)
                    for mask, bins in zip(is_open, get_binned_features(batch))
                ]
            )
            bin_indices = positions, get_binned_features(batch)[positions, row_indices]
            keys = {
                "position": positions,
                "rows_before": rows_before[bin_indices],
                "sum_before": sum_before[bin_indices],
                "value": batch["features"][positions, row_indices],
            }
            return sum_by_keys(
                pa.table({**keys, "sum": self.residuals(batch)[row_indices]}),
                list(keys),
            )

        return map_batches(dataset.blocks, sum_by_value, _VALUE_SUMS)

    def leading_cuts(self, values: DataFrame) -> DataFrame:
        """Return the near-best splits of each slice.

        A split preceded by one with equal or higher gain can never be selected. Dropping those keeps the result small.
        """
        slice_keys = [*_BIN, SLICE_COLUMN]
        preceding_window = (
            Window.partitionBy(*slice_keys)
            .orderBy("value")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        max_preceding_gain = F.max("gain").over(preceding_window)
        left_totals = {
            name: col(f"{name}_before") + col(f"{name}_running")
            for name in ("rows", "sum")
        }
        candidates_df = (
            values.withColumns(left_totals)
            .where(col("rows").between(self.min_rows, self.total - self.min_rows))
            .withColumn("gain", self.gain(col("rows"), col("sum")))
            .withColumn("is_beaten", max_preceding_gain >= col("gain"))
        )
        near_best_df = _filter_near_best_splits(candidates_df, slice_keys).where(
            "is_beaten IS NOT TRUE"
        )
        return near_best_df.select("position", "value", "gain", "rows", "sum")

    def gain(self, rows, residual_sum):
        return residual_sum * residual_sum * self.total / (rows * (self.total - rows))

    def residuals(self, batch: Batch) -> np.ndarray:
        residuals = batch["label"] - self.mean
        for stump in self.earlier:
            goes_left = (
                batch["features"][self.features.index(stump.feature)] <= stump.threshold
            )
            residuals -= np.take([stump.right_value, stump.left_value], goes_left)
        return residuals

    def histogram(self, batch: Batch):
        """Yield the row count and the positive and negative residual sums per feature and non-missing bin."""
        residuals = self.residuals(batch)
        weights = None, np.maximum(residuals, 0), np.minimum(residuals, 0)
        sums = np.array(
            [
                [np.bincount(bins, weight, MAX_BINS + 1) for weight in weights]
                for bins in get_binned_features(batch)
            ]
        )
        sums[:, :, 0] = 0
        yield "bins", sums


def _running_totals_within_bins(values: DataFrame, max_bin_rows: float) -> DataFrame:
    """Add ``SLICE_COLUMN`` and the per-bin running totals ``rows_running`` and ``sum_running``."""
    sum_cols = ["rows", "sum"]
    if max_bin_rows <= WINDOW_ROWS:
        running_window = Window.partitionBy(*_BIN).orderBy("value")
        running_totals = {
            f"{name}_running": F.sum(name).over(running_window) for name in sum_cols
        }
        return values.withColumns({SLICE_COLUMN: lit(0), **running_totals})
    value_sums_df = values.groupBy(*_BIN, "sum_before", "value").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    return with_running_totals(
        slice_by_range(value_sums_df, ["position", "value"]), _BIN, ["value"], sum_cols
    )


def _filter_near_best_splits(
    candidates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    max_gain = F.max("gain").over(Window.partitionBy(*keys))
    return candidates_df.withColumn("greatest", max_gain).where(
        col("gain") >= col("greatest") * (1 - TIE)
    )
