"""Aggregate expressions with fixed-size state, so partial aggregation reduces hot keys before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, lit, struct, when

from duecast.functions import ColumnOrName, as_column


def row_count() -> Column:
    return F.count(lit(1))


def fraction_where(condition: Column) -> Column:
    return count_if(condition) / row_count()


def strict_mean(value: ColumnOrName) -> Column:
    """Return the mean, or null if any value is null."""
    return when(F.count(value) == row_count(), avg(value))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the non-null value with the highest count among (value, count) rows; ties go to the smallest value."""
    return _min_non_null_by(as_column(value), -as_column(count))


def least_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the non-null value with the lowest count among (value, count) rows; ties go to the smallest value."""
    return _min_non_null_by(as_column(value), as_column(count))


def _min_non_null_by(value: Column, sort_key: Column) -> Column:
    return F.min(
        when(value.isNotNull(), struct(sort_key.alias("order"), value.alias("value")))
    )["value"]
