"""Quantile binning, which discretizes each numeric feature value into a one-byte bin index."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    count_if,
    explode,
    floor,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    zeroifnull,
)

from duecast.features.vectors import INDICATORS, feature_vector
from duecast.functions import ColumnOrName
from duecast.functions.aggregates import row_count
from duecast.functions.arrays import string_array_literal
from duecast.functions.hashing import uniform
from duecast.operators.running import with_running_totals, slice_by_range
from duecast.sources.schemas import create_small_dataframe
from duecast.trees.batches import to_list_array, to_numpy
from duecast.trees.model import MAX_THRESHOLD
from duecast.trees.settings import BinningSettings

MISSING_BIN = 0

_BINS_SCHEMA = "position int, feature string, edges array<double>"


@dataclass(frozen=True, eq=False)
class Bins:
    """Ascending bin upper bounds for each feature. Bin 0 holds missing values and the last bin is unbounded.

    ``indicators`` is the number of sparse features that follow these dense ones; they have no names or edges here.
    """

    names: tuple[str, ...]
    edges: tuple[np.ndarray, ...]
    categorical: frozenset[str] = frozenset()
    indicators: int = 0

    @property
    def dtype(self) -> np.dtype:
        """The bin index dtype: one byte, unless a categorical feature has too many codes to fit."""
        return np.min_scalar_type(self.sizes.max(initial=1) - 1)

    @property
    def sizes(self) -> np.ndarray:
        return np.array([len(edges) + 2 for edges in self.edges], int)

    def assign(self, columns: np.ndarray) -> np.ndarray:
        """Return the bin indices for a features x rows matrix."""
        binned = np.empty(columns.shape, self.dtype)
        for feature_index, (edges, values) in enumerate(zip(self.edges, columns)):
            binned[feature_index] = np.where(
                np.isnan(values), MISSING_BIN, np.searchsorted(edges, values) + 1
            )
        return binned

    def upper_bound(self, feature_index: int, bin_index: int) -> float:
        edges = (
            self.edges[feature_index]
            if feature_index < len(self.edges)
            else np.zeros(1)
        )
        return edges[bin_index - 1] if bin_index <= len(edges) else MAX_THRESHOLD


def fit_bins(
    df: DataFrame,
    feature_names: Sequence[str],
    key: ColumnOrName,
    total_rows: int,
    settings: BinningSettings = BinningSettings(),
) -> Bins:
    """Fit equal-frequency bins. A low-cardinality feature gets one bin per distinct value, however rare.

    Edges are exact quantiles, so they do not depend on partitioning. All rows are used unless sampling is enabled,
    in which case rows are sampled by ``key``.
    """
    numeric_columns = sorted(
        set(feature_names) & set(df.columns) - set(settings.categorical)
    )
    sample_df = (
        df.where(uniform(key, "bins") * total_rows < settings.sample_rows)
        if settings.sample_rows
        else df
    )
    edges = _compute_quantile_edges(
        sample_df, numeric_columns, settings.max_bins
    ) | _compute_categorical_edges(df, settings)
    if not edges.keys() >= set(feature_names):
        # The remaining features are indicators, which have one edge unless they are constant.
        active_indicators = array_intersect(
            INDICATORS,
            string_array_literal([name for name in feature_names if name not in edges]),
        )
        counts_df = (
            df.select(explode(active_indicators).alias("name")).groupBy("name").count()
        )
        edges |= {
            row.name: np.zeros(1)
            for row in counts_df.where(col("count") < total_rows).collect()
        }
    return Bins(
        tuple(feature_names),
        tuple(edges.get(name, np.zeros(0)) for name in feature_names),
        frozenset(settings.categorical),
    )


def bin_indices(df: DataFrame, bins: Bins) -> Column:
    """Return an array column with the bin index of each feature."""

    @arrow_udf("array<int>")
    def assign_bins(vectors: pa.Array) -> pa.Array:
        return to_list_array(bins.assign(to_numpy(vectors).T).astype(np.int32))

    return assign_bins(feature_vector(df, bins.names))


def bins_to_dataframe(spark: SparkSession, bins: Bins) -> DataFrame:
    rows = [
        (position, name, bins.edges[position].tolist())
        for position, name in enumerate(bins.names)
    ]
    return create_small_dataframe(spark, rows, _BINS_SCHEMA)


def save_bins(spark: SparkSession, bins: Bins, path: str) -> None:
    bins_to_dataframe(spark, bins).coalesce(1).write.parquet(path)


def load_bins(spark: SparkSession, path: str) -> Bins:
    rows = sorted(spark.read.schema(_BINS_SCHEMA).parquet(path).collect())
    return Bins(
        tuple(row.feature for row in rows), tuple(np.array(row.edges) for row in rows)
    )


def count_rows_per_bin(
    df: DataFrame, bins: Bins, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return the ``upper_bound`` and the row count for each condition per feature and bin, including empty bins.

    In the output, bins are numbered from 0 and bin -1 holds missing values.
    """
    exploded_bins = posexplode_outer(bin_indices(df, bins)).alias("position", "number")
    counts_df = (
        df.select("*", exploded_bins)
        .groupBy("position", "number")
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    bin_range = sequence(lit(MISSING_BIN), size("edges") + 1)
    all_bins_df = bins_to_dataframe(df.sparkSession, bins).withColumn(
        "number", explode(bin_range)
    )
    report_df = all_bins_df.join(counts_df, ["position", "number"], "left")
    output_bin = col("number") - 1
    return report_df.select(
        "feature",
        output_bin.alias("bin"),
        get("edges", output_bin).alias("upper_bound"),
        *[zeroifnull(name).alias(name) for name in conditions],
    )


def _compute_quantile_edges(
    df: DataFrame, columns: Sequence[str], max_bins: int
) -> dict[str, np.ndarray]:
    """Compute exact quantile edges for each column.

    Values are counted before the shuffle and ranked within range partitions, so no task holds an entire feature.
    """
    values = df.select(
        posexplode(feature_vector(df, columns)).alias("position", "value")
    ).dropna()
    counts_df = (
        values.groupBy("position", "value")
        .agg(row_count().alias("rows"))
        .withColumn("values", lit(1))
    )
    ranked_df = with_running_totals(
        slice_by_range(counts_df, ["position", "value"]),
        ["position"],
        ["value"],
        ["rows", "values"],
    )
    cumulative = col("rows_running")
    total = col("rows_total")
    crosses_quantile = floor(cumulative * max_bins / total) > floor(
        (cumulative - col("rows")) * max_bins / total
    )
    edges_df = ranked_df.where(
        (cumulative < total) & (crosses_quantile | (col("values_total") <= max_bins))
    )
    positions, values = (
        column.to_numpy()
        for column in edges_df.select("position", "value").toArrow().columns
    )
    return {
        name: np.sort(values[positions == position])
        for position, name in enumerate(columns)
    }


def _compute_categorical_edges(
    df: DataFrame, settings: BinningSettings
) -> dict[str, np.ndarray]:
    """Compute edges that map category code n to bin n + 1."""
    if not settings.categorical:
        return {}
    max_codes = df.agg(
        *[zeroifnull(F.max(name)) for name in settings.categorical]
    ).first()
    return {
        name: np.arange(float(max_code))
        for name, max_code in zip(settings.categorical, max_codes)
    }
