"""Column expressions. All are composed of built-in Spark functions and run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def clamp(value: Column, lower: float, upper: float) -> Column:
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
