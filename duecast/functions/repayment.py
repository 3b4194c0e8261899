"""Business rules for repayment status (repaid, early, overdue) and a loan's possible cash flow dates."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    get,
    greatest,
    least,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from duecast.functions import ColumnOrName, as_column

# Sentinel date that marks an unpaid instalment in the repayment log.
UNPAID_SENTINEL_DATE = datetime.date(2200, 1, 1)

# Classes 0 to 31 are days paid before the due date; the last class is overdue.
OVERDUE_CLASS = 32
CLASS_COUNT = 33


def days_early(
    repay_date: ColumnOrName = "repay_date", due_date: ColumnOrName = "due_date"
) -> Column:
    """Return the due date minus the repayment date, in days: positive when early, negative when late."""
    return datediff(due_date, repay_date)


def days_strictly_early() -> Column:
    """Return ``days_early`` for payments made before the due date, otherwise null."""
    gap = days_early()
    return when(gap > 0, gap)


def is_repaid(repay_date: ColumnOrName = "repay_date") -> Column:
    """Check whether a logged instalment was paid. A null date counts as paid on an unknown date."""
    return ~as_column(repay_date).eqNullSafe(lit(UNPAID_SENTINEL_DATE))


def repayment_known_date() -> Column:
    """Return the date by the end of which an instalment is both due and known to be paid, or null if unpaid."""
    return when(is_repaid(), greatest("due_date", "repay_date"))


def repay_class() -> Column:
    """Return a loan's class label: its days early if between 0 and 31, otherwise the overdue class."""
    gap = days_early()
    return when(gap.between(0, OVERDUE_CLASS - 1), gap).otherwise(OVERDUE_CLASS)


def is_overdue(label: ColumnOrName = "label") -> Column:
    """Return 1 for the overdue class, otherwise 0."""
    return (as_column(label) == OVERDUE_CLASS).cast("int")


def relevance(label: ColumnOrName = "label") -> Column:
    """Return the relevance grade for ranking loans: 2 if paid early, 1 if paid on the due date, 0 if overdue."""
    label = as_column(label)
    return when(label == OVERDUE_CLASS, 0).when(label == 0, 1).otherwise(2)


def window_days() -> Column:
    """Return the days from origination to the first due date; may be zero or negative for anomalous loans."""
    return datediff("due_date", "auditing_date")


def deal_month() -> Column:
    return trunc("auditing_date", "month")


def first_cash_flow_date(with_deal_day: bool) -> Column:
    """Return the origination date if ``with_deal_day`` is set, otherwise the day after, capped at the due date."""
    return least(date_add("auditing_date", 0 if with_deal_day else 1), col("due_date"))


def cash_flow_dates(with_deal_day: bool) -> Column:
    """Return all dates from ``first_cash_flow_date`` through the due date."""
    return sequence(first_cash_flow_date(with_deal_day), col("due_date"))


def day_probability(probabilities: ColumnOrName, days: Column) -> Column:
    """Return the probability of repayment ``days`` days early, or 0 for the overdue class and out-of-range values."""
    return coalesce(when(days < OVERDUE_CLASS, get(probabilities, days)), lit(0.0))


def normalize_amount(amount: Column) -> Column:
    """Normalize an amount for submission: replace nulls and negatives with 0 and round to four decimal places."""
    return F.round(greatest(amount, lit(0.0)), 4)


def adjust_repay_date(date: Column) -> Column:
    """Move a repayment date on or before origination to the day after origination; return null if it is overdue."""
    is_too_early = date <= col("auditing_date")
    return when(is_too_early, date_add("auditing_date", 1)).when(
        date <= col("due_date"), date
    )


def class_to_repay_date(label: ColumnOrName) -> Column:
    """Convert a class label to a repayment date, or null for the overdue class."""
    label = as_column(label)
    return when(label < OVERDUE_CLASS, adjust_repay_date(date_sub("due_date", label)))


def daily_rate(count: ColumnOrName, first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return events per day between two dates, or null if the dates are equal."""
    return try_divide(count, datediff(last, first))
