"""Exact per-key quantiles with handling for data skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, floor, sort_array, when

from duecast.functions.aggregates import row_count
from duecast.functions.arrays import interpolate, sorted_quantile
from duecast.operators.joins import HotKeyStats
from duecast.operators.running import with_running_totals, slice_by_range
from duecast.sources.folders import checkpoint_frame

QUARTILES = {"25": 0.25, "50": 0.5, "75": 0.75}


def aggregate_with_quantiles(
    df: DataFrame,
    key: str,
    measures: Sequence[str],
    aggregates: Sequence[Column] = (),
    fractions: Mapping[str, float] = QUARTILES,
    hot: HotKeyStats | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key with ``aggregates`` and a linearly interpolated ``<measure>_<name>`` per fraction.

    Values of regular keys are collected into a sorted array within the same aggregation. Values of hot keys are
    never collected: they are range-partitioned across all tasks instead. Hot keys are detected unless ``hot`` is given.
    If ``among`` is given, the result is limited to the keys it contains.
    """
    hot = hot or HotKeyStats.probe(df, [key])
    regular_df, hot_df = hot.split(df) if hot.sizes else (df, None)

    def filter_keys(input_df: DataFrame) -> DataFrame:
        return (
            input_df
            if among is None
            else input_df.join(among.select(key), key, "left_semi")
        )

    # Shuffle the raw rows, because partially aggregated arrays of one or two values would be far larger.
    regular_stats = _quantiles_from_sorted_arrays(
        filter_keys(regular_df.repartition(key)), key, measures, aggregates, fractions
    )
    if hot_df is None:
        return regular_stats
    hot_df = checkpoint_frame(hot_df)
    quantiles = _quantiles_from_range_slices(hot_df, key, measures, fractions)
    hot_stats = (
        hot_df.groupBy(key)
        .agg(row_count().alias("_rows"), *aggregates)
        .join(quantiles, key, "left")
    )
    return regular_stats.unionByName(filter_keys(hot_stats.drop("_rows")))


def _quantiles_from_sorted_arrays(
    df: DataFrame,
    key: str,
    measures: Sequence[str],
    aggregates: Sequence[Column],
    fractions: Mapping[str, float],
) -> DataFrame:
    sorted_arrays = {
        f"_{measure}": sort_array(collect_list(measure)) for measure in measures
    }
    quantiles = {
        f"{measure}_{name}": sorted_quantile(f"_{measure}", fraction)
        for measure in measures
        for name, fraction in fractions.items()
    }
    grouped_df = df.groupBy(key).agg(
        *aggregates, *[values.alias(name) for name, values in sorted_arrays.items()]
    )
    return grouped_df.withColumns(quantiles).drop(*sorted_arrays)


def _quantiles_from_range_slices(
    df: DataFrame, key: str, measures: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    value_counts = (
        df.select(key, *[col(measure).cast("double") for measure in measures])
        .unpivot(key, list(measures), "measure", "value")
        .where(col("value").isNotNull())
        .groupBy(key, "measure", "value")
        .count()
    )
    running_counts = with_running_totals(
        slice_by_range(value_counts, [key, "measure", "value"]),
        [key, "measure"],
        ["value"],
        ["count"],
    )

    def quantile(measure: str, fraction: float) -> Column:
        position = when(col("measure") == measure, (col("count_total") - 1) * fraction)
        lower, upper = (
            F.min(when(col("count_running") > round_fn(position), col("value")))
            for round_fn in (floor, ceil)
        )
        return interpolate(lower, upper, F.max(position))

    return running_counts.groupBy(key).agg(
        *[
            quantile(m, fraction).alias(f"{m}_{name}")
            for m in measures
            for name, fraction in fractions.items()
        ]
    )
