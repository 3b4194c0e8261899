"""Per-user features aggregated from the repayment log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    collect_set,
    count_distinct,
    datediff,
    lit,
    nullifzero,
    size,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from duecast.functions.aggregates import row_count, fraction_where, strict_mean
from duecast.functions.arrays import day_diffs
from duecast.functions.repayment import (
    days_early,
    days_strictly_early,
    is_repaid,
    daily_rate,
)
from duecast.operators.joins import HotKeyStats
from duecast.operators.quantiles import QUARTILES, aggregate_with_quantiles

REPAY_COUNTERS = ("instalments", "repaid", "paid_early", "days_early")


def add_repayment_flags(instalments: DataFrame) -> DataFrame:
    """Replace ``repay_date`` and ``repay_amt`` with ``is_repay`` and ``repay_gap`` (days paid early)."""
    flags = {"is_repay": is_repaid().cast("int"), "repay_gap": days_early()}
    return instalments.withColumns(flags).drop("repay_date", "repay_amt")


def aggregate_repay_summary(instalments: DataFrame) -> DataFrame:
    """Return each user's instalment count, repayment ratio, and mean days early over their early payments."""
    return instalments.groupBy("user_id").agg(*_repay_summary_aggregates())


def aggregate_repay_frequency(instalments: DataFrame) -> DataFrame:
    """Extend ``aggregate_repay_summary`` with due date frequency and intervals. Supports batch and streaming input."""
    return _with_frequency_features(
        instalments.groupBy("user_id").agg(
            *_repay_summary_aggregates(), _collect_due_dates()
        )
    )


def aggregate_repay_history(
    instalments: DataFrame,
    users: DataFrame | None = None,
    hot: HotKeyStats | None = None,
) -> DataFrame:
    """Extend ``aggregate_repay_frequency`` with statistics of instalment number, amount and days early.

    The log is shuffled only once.
    """
    metrics = {
        "user_repay_order": col("order_id"),
        "user_repay_amt": col("due_amt"),
        "user_repay_gap": days_strictly_early(),
    }
    aggregates = [
        *_repay_summary_aggregates(),
        _collect_due_dates(),
        strict_mean("order_id").alias("user_repay_order_mean"),
        strict_mean("due_amt").alias("user_repay_amt_mean"),
        *[F.max(metric).alias(f"{metric}_max") for metric in metrics],
        *[F.min(metric).alias(f"{metric}_min") for metric in metrics],
    ]
    metrics_df = instalments.withColumns(metrics)
    return _with_frequency_features(
        aggregate_with_quantiles(
            metrics_df, "user_id", list(metrics), aggregates, hot=hot, among=users
        )
    ).select(
        "user_id",
        "user_repay_count",
        "user_repay_freq",
        *[f"user_repay_interval_{statistic}" for statistic in ("max", "min", "avg")],
        "user_repay_ratio",
        *[
            f"{metric}_{statistic}"
            for metric in metrics
            for statistic in ("mean", "max", "min", *QUARTILES)
        ],
    )


def aggregate_repay_totals(instalments: DataFrame) -> DataFrame:
    """Return the extra per-user totals used by the final models.

    Any non-null ``repay_date`` counts as repaid here, including the unpaid sentinel date.
    """
    return instalments.groupBy("user_id").agg(
        row_count().alias("user_repay_num"),
        F.max("order_id").alias("user_repay_max_order"),
        strict_mean("order_id").alias("user_repay_avg_order"),
        count_distinct("listing_id").alias("user_repay_unique_listing"),
        F.count("repay_date").alias("user_repay_is_repay"),
        (F.count("repay_date") / row_count()).alias("user_repay_ratio_2"),
        F.max("due_amt").alias("user_repay_max_due_amt"),
        zeroifnull(F.sum("due_amt")).alias("user_repay_sum_due_amt"),
    )


def repay_counter_columns() -> dict[str, Column]:
    """Return an instalment's increments to its user's counters. They are integers, so they can be retracted exactly."""
    gap = days_strictly_early()
    increments = [lit(1), is_repaid(), gap.isNotNull(), zeroifnull(gap)]
    return {
        name: increment.cast("bigint")
        for name, increment in zip(REPAY_COUNTERS, increments)
    }


def repay_summary_from_counters() -> dict[str, Column]:
    """Derive the ``aggregate_repay_summary`` columns from per-user sums of ``repay_counter_columns``.

    All are null for a user with no remaining instalments.
    """
    return {
        "user_repay_count": nullifzero("instalments").cast("double"),
        "user_repay_ratio": try_divide("repaid", "instalments"),
        "user_repay_gap_mean": try_divide("days_early", "paid_early"),
    }


def _repay_summary_aggregates() -> list[Column]:
    return [
        row_count().alias("user_repay_count"),
        fraction_where(is_repaid()).alias("user_repay_ratio"),
        avg(days_strictly_early()).alias("user_repay_gap_mean"),
    ]


def _collect_due_dates() -> Column:
    """Collect a user's sorted distinct due dates. Dates have low cardinality, so the set is small at any row count."""
    return sort_array(collect_set("due_date")).alias("due_dates")


def _with_frequency_features(users: DataFrame) -> DataFrame:
    count = col("user_repay_count")
    dates = col("due_dates")
    first_date = array_min(dates)
    last_date = array_max(dates)
    intervals = day_diffs(dates)
    frequency_features = {
        "user_repay_freq": daily_rate(count, first_date, last_date),
        "user_repay_interval_max": when(count > 1, zeroifnull(array_max(intervals))),
        "user_repay_interval_min": when(count > size(dates), 0).otherwise(
            array_min(intervals)
        ),
        "user_repay_interval_avg": try_divide(
            datediff(last_date, first_date), count - 1
        ),
    }
    return users.withColumns(frequency_features).drop("due_dates")
