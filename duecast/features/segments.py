"""Repayment statistics by borrower segment: gender, age or province."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    desc_nulls_first,
    percentile,
    row_number,
    try_divide,
    when,
)

from duecast.functions.aggregates import most_frequent
from duecast.functions.arrays import unpivot_values
from duecast.functions.repayment import days_early, is_repaid
from duecast.operators.joins import HotKeyStats, Lookup, salted_join
from duecast.operators.quantiles import QUARTILES

DIMENSIONS = ("gender", "age", "id_province", "cell_province")
SEGMENT_KEYS = ["dimension", "segment"]
GAP_STATISTICS = ("mean", "max", "min", *QUARTILES, "mode")


def explode_by_segment(
    df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Explode each row into one row per non-null dimension, so that a single aggregation covers all dimensions."""
    values = {dimension: col(dimension).cast("string") for dimension in dimensions}
    return df.select("*", unpivot_values(values, *SEGMENT_KEYS)).where(
        col("segment").isNotNull()
    )


def explode_instalments_by_segment(
    instalments: DataFrame,
    profiles: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    hot_keys: HotKeyStats | None = None,
) -> DataFrame:
    """Join instalments to their users' latest ``profiles``, then apply ``explode_by_segment``."""
    joined = salted_join(
        instalments,
        profiles.select("user_id", *dimensions),
        ["user_id"],
        "inner",
        sized_by=hot_keys,
    )
    return explode_by_segment(joined, dimensions)


def segment_stats(
    instalments: DataFrame,
    profiles: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    hot_keys: HotKeyStats | None = None,
) -> DataFrame:
    """Return each segment's log row count, repayment ratio, and exact statistics of days paid early.

    Segments can be heavily skewed, but gaps are whole days, so rows are pre-aggregated into a small histogram
    of counts per gap. The quartiles and mode are computed from that histogram.
    """
    gap = col("gap")
    count = col("count")
    repaid = col("repaid")
    outcomes = instalments.select(
        "user_id",
        is_repaid().alias("repaid"),
        when(is_repaid(), days_early()).alias("gap"),
    )
    histogram = (
        explode_instalments_by_segment(outcomes, profiles, dimensions, hot_keys)
        .groupBy(*SEGMENT_KEYS, repaid, gap)
        .count()
    )
    repaid_count = F.sum(when(repaid, count).otherwise(0))
    has_missing_gap = bool_or(repaid & gap.isNull())
    quartiles = percentile(gap, list(QUARTILES.values()), count)
    return histogram.groupBy(*SEGMENT_KEYS).agg(
        F.sum(count).alias("log_rows"),
        (repaid_count / F.sum(count)).alias("repay_ratio"),
        when(~has_missing_gap, try_divide(F.sum(gap * count), repaid_count)).alias(
            "gap_mean"
        ),
        F.max(gap).alias("gap_max"),
        F.min(gap).alias("gap_min"),
        *[
            quartiles[index].alias(f"gap_{name}")
            for index, name in enumerate(QUARTILES)
        ],
        most_frequent(gap, count).alias("gap_mode"),
    )


def segment_feature_names(dimension: str) -> dict[str, str]:
    """Map each segment statistic to its feature name. The spelling must match what saved models expect."""
    names = {
        f"gap_{statistic}": f"{dimension}_repay_gap_{statistic}"
        for statistic in GAP_STATISTICS
    }
    if dimension == "gender":
        return {**names, "repay_ratio": "gender_rey_ratio"}
    return {
        **names,
        **{
            name: f"{dimension}_{name}"
            for name in ("mean_gap_rank", "repay_ratio", "ratio_rank")
        },
    }


def build_segment_features(
    borrowers: DataFrame,
    profiles: DataFrame,
    instalments: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    hot_keys: HotKeyStats | None = None,
) -> DataFrame:
    """Return the dimension values, segment statistics and segment ranks for each borrower with a profile.

    Statistics are computed over all users' logs; ranks cover only the segments present in the borrower's cohort.
    """
    borrower_features = borrowers.join(
        profiles.select("user_id", *dimensions), "user_id"
    )
    cohort_segments = (
        explode_by_segment(borrower_features, dimensions)
        .select("cohort", *SEGMENT_KEYS)
        .distinct()
    )
    # Window partitions are small: one row per age or province.
    window = Window.partitionBy("cohort", "dimension")
    tiebreakers = [
        when(col("dimension") == "age", col("segment").try_cast("int")),
        col("segment"),
    ]
    ranks = {
        "mean_gap_rank": row_number().over(
            window.orderBy(asc_nulls_last("gap_mean"), *tiebreakers)
        ),
        "ratio_rank": row_number().over(
            window.orderBy(desc_nulls_first("repay_ratio"), *tiebreakers)
        ),
    }
    stats = cohort_segments.join(
        segment_stats(instalments, profiles, dimensions, hot_keys), SEGMENT_KEYS, "left"
    )
    stats_lookup = Lookup.of(stats.withColumns(ranks))
    for dimension in dimensions:
        borrower_features = join_segment_stats(
            borrower_features,
            stats_lookup,
            dimension,
            ["cohort"],
            segment_feature_names(dimension),
        )
    return borrower_features


def join_segment_stats(
    df: DataFrame,
    lookup: Lookup,
    dimension: str,
    keys: Sequence[str],
    aliases: dict[str, str],
) -> DataFrame:
    """Join one dimension's columns from a lookup keyed by ``SEGMENT_KEYS`` and ``keys``, renamed using ``aliases``."""
    segment_key = (
        col("segment").try_cast(df.schema[dimension].dataType).alias(dimension)
    )
    columns = [col(column).alias(alias) for column, alias in aliases.items()]
    dimension_lookup = lookup.narrow(
        lambda stats: stats.where(col("dimension") == dimension).select(
            *keys, segment_key, *columns
        )
    )
    return dimension_lookup.attach_to(df, [*keys, dimension])
