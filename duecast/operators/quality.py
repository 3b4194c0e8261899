"""Data quality reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from duecast.functions.aggregates import row_count
from duecast.functions.repayment import first_cash_flow_date


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``null_count`` and the exact ``distinct_count`` for each column."""

    def build_column_stats(column: str) -> Column:
        return struct(
            lit(column).alias("column_name"),
            row_count().alias("row_count"),
            count_if(col(column).isNull()).alias("null_count"),
            count_distinct(column).alias("distinct_count"),
        )

    return _aggregate_to_rows(df, [build_column_stats(column) for column in df.columns])


def profile_feature_nulls(
    loans: DataFrame, cohorts: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return the null count and value range per cohort and feature, including empty cohorts."""
    cohort_stats = (
        loans.unpivot("cohort", list(features), "feature", "value")
        .groupBy("cohort", "feature")
        .agg(
            row_count().alias("loans"),
            count_if(col("value").isNull()).alias("null_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    report = _fill_missing_groups(
        cohort_stats, {"cohort": cohorts, "feature": features}, ["loans", "null_count"]
    )
    is_complete = (col("null_count") == 0).alias("is_complete")
    return report.select(
        "cohort",
        "feature",
        "loans",
        "null_count",
        is_complete,
        "min_value",
        "max_value",
    )


def compute_source_coverage(
    cohorts: Mapping[str, DataFrame], sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the covered borrowers and their source rows for each cohort and source table.

    All tables are unioned and counted per user in a single shuffle, with no joins.
    """
    tables = {**cohorts, **sources}
    unioned_df = reduce(
        DataFrame.unionByName,
        [
            table.select("user_id", lit(index).alias("origin"))
            for index, table in enumerate(tables.values())
        ],
    )
    user_counts = unioned_df.groupBy("user_id").agg(
        *[
            count_if(col("origin") == index).alias(name)
            for index, name in enumerate(tables)
        ]
    )

    def build_coverage_stats(cohort: str, source: str) -> Column:
        in_cohort = col(cohort) > 0
        source_rows = col(source)
        return struct(
            lit(cohort).alias("cohort"),
            lit(source).alias("source_table"),
            count_if(in_cohort).alias("cohort_users"),
            count_if(in_cohort & (source_rows > 0)).alias("covered_users"),
            zeroifnull(F.sum(when(in_cohort, source_rows))).alias("kept_rows"),
            zeroifnull(F.sum(when(~in_cohort, source_rows))).alias("dropped_rows"),
            zeroifnull(F.max(when(in_cohort, source_rows))).alias("max_user_rows"),
        )

    return _aggregate_to_rows(
        user_counts,
        [
            build_coverage_stats(cohort, source)
            for cohort in cohorts
            for source in sources
        ],
    )


def check_requested_days(requested_days: DataFrame, loans: DataFrame) -> DataFrame:
    """Count duplicate, missing and unexpected forecast dates for each loan in either input."""
    expected_ranges = loans.select(
        "listing_id",
        first_cash_flow_date(with_deal_day=True).alias("first_day"),
        "due_date",
    )
    day_counts = requested_days.groupBy("listing_id", "repay_date").count()
    matched_days = count_if(
        col("repay_date").between(col("first_day"), col("due_date"))
    )
    total_rows = zeroifnull(F.sum("count"))
    distinct_days = count("repay_date")
    report = (
        day_counts.join(expected_ranges, "listing_id", "full")
        .groupBy("listing_id")
        .agg(
            (count("due_date") > 0).alias("known_loan"),
            total_rows.alias("sample_rows"),
            (total_rows - distinct_days).alias("repeated_rows"),
            (
                zeroifnull(F.max(datediff("due_date", "first_day") + 1)) - matched_days
            ).alias("missing_days"),
            (distinct_days - matched_days).alias("extra_days"),
        )
    )
    error_count = col("repeated_rows") + col("missing_days") + col("extra_days")
    return report.withColumn("is_complete", col("known_loan") & (error_count == 0))


def _aggregate_to_rows(df: DataFrame, summaries: Sequence[Column]) -> DataFrame:
    """Compute structs of aggregates in one pass and return each as a row."""
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def _fill_missing_groups(
    report: DataFrame,
    key_values: Mapping[str, Sequence[str]],
    count_columns: Sequence[str],
) -> DataFrame:
    """Return a ``report`` row for every combination of ``key_values``, filling missing counts with 0."""
    all_groups = report.sparkSession.range(1, numPartitions=1)
    for key, values in key_values.items():
        all_groups = all_groups.withColumn(key, explode(lit(list(values))))
    return (
        all_groups.drop("id")
        .join(report, list(key_values), "left")
        .fillna(0, list(count_columns))
    )
