"""Sparse binary features of any cardinality, where each row stores only its active features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    col,
    explode,
    lit,
    size,
    zeroifnull,
)

from duecast.operators.encoding import fit_vocabulary, one_hot_encode
from duecast.operators.joins import Lookup
from duecast.sources.schemas import create_small_dataframe


class SparseFeatures(NamedTuple):
    """Indicators backed by a (name, position) ``vocabulary`` table. ``column`` lists each row's active positions."""

    vocabulary: Lookup
    column: str = "hot_positions"

    @classmethod
    def learn(
        cls, df: DataFrame, names_col: str, path: str | None = None
    ) -> SparseFeatures:
        """Fit a vocabulary with one feature per distinct element of the array column ``names_col``."""
        return cls(fit_vocabulary(df, names_col, path))

    def attach_to(
        self, df: DataFrame, keys: Sequence[str], names_col: str
    ) -> DataFrame:
        """Add ``column`` to ``df``, which must be unique on ``keys``. Out-of-vocabulary names are dropped."""
        encoded_df = one_hot_encode(
            df.withColumn(names_col, array_distinct(names_col)),
            keys,
            names_col,
            self.vocabulary,
        )
        return df.join(
            encoded_df.select(*keys, col("hot_positions").alias(self.column)),
            list(keys),
        )

    def bin_counts(self, df: DataFrame) -> DataFrame:
        """Return the bin ``edges`` and per-bin row counts (``rows``) in ``df`` for each feature ``name``."""
        counts_df = (
            df.select(explode(self.column).alias("position"))
            .groupBy("position")
            .count()
        )
        active_count = zeroifnull("count")
        row_counts = F.filter(
            array(df.count() - active_count, active_count), lambda count: count > 0
        )
        edges = array_repeat(lit(0.0), size(row_counts) - 1).alias("edges")
        return self.vocabulary.rows.join(counts_df, "position", "left").select(
            "name", edges, row_counts.alias("rows")
        )

    def names_at(self, positions: Sequence[int]) -> list[str]:
        vocabulary_df = self.vocabulary.rows
        positions_df = create_small_dataframe(
            vocabulary_df.sparkSession,
            [(position,) for position in positions],
            "position int",
        )
        name_by_position = dict(
            vocabulary_df.join(positions_df, "position")
            .select("position", "name")
            .collect()
        )
        return [name_by_position[position] for position in positions]


class SparseFeatureMatrix:
    """A features x rows matrix view: the ``dense`` features, followed by indicators that are stored sparsely.

    An indicator is 0 or 1 in a matrix of doubles, and 1 or 2 in a matrix of bin indices, where 0 means missing.
    """

    def __init__(self, dense: np.ndarray, ones: pa.ListArray) -> None:
        positions = ones.flatten().to_numpy()
        order = np.argsort(positions, kind="stable")
        self.dense = dense
        self.shape = (None, len(ones))
        self._positions = positions[order]
        self._holders = np.repeat(
            np.arange(len(ones)), ones.value_lengths().fill_null(0).to_numpy()
        )[order]

    def __getitem__(self, feature: int | np.ndarray) -> np.ndarray:
        """Return the values of one dense or sparse feature, or of several dense features."""
        if np.ndim(feature) or feature < len(self.dense):
            return self.dense[feature]
        values = np.full(self.shape[1], self.dense.dtype.kind == "u", self.dense.dtype)
        values[self.ones(feature - len(self.dense), 1)[0]] += 1
        return values

    def ones(self, first: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and offsets from ``first`` of the nonzeros in ``count`` consecutive indicators."""
        span = slice(
            *np.searchsorted(
                self._positions, np.array([first, first + count], self._positions.dtype)
            )
        )
        return self._holders[span], self._positions[span] - first
