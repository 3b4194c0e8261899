"""Expressions for building short arrays and computing their statistics."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    ceil,
    datediff,
    floor,
    get,
    inline,
    lit,
    parse_json,
    size,
    struct,
    transform,
    try_variant_get,
    zip_with,
)

from duecast.functions import ColumnOrName, as_column


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array, sent to the JVM as one JSON literal to avoid a Py4J call per element."""
    return try_variant_get(
        parse_json(lit(json.dumps(list(values)))), "$", "array<string>"
    )


def unpivot_values(
    values: Mapping[str, Column], name_column: str, value_column: str
) -> Column:
    """Return a generator expression that unpivots values of the same type into (name, value) rows."""
    pairs = [
        struct(lit(name).alias(name_column), value.alias(value_column))
        for name, value in values.items()
    ]
    return inline(array(*pairs))


def interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Linearly interpolate at a fractional ``position``, given the values at its floor and ceiling."""
    lower_double = lower.cast("double")
    return lower_double + (upper - lower_double) * (position - floor(position))


def sorted_quantile(values: ColumnOrName, fraction: float) -> Column:
    """Return the linearly interpolated quantile of an ascending array, or null if it is empty."""
    position = (size(values) - 1) * fraction
    lower, upper = (
        get(values, round_fn(position).cast("int")) for round_fn in (floor, ceil)
    )
    return interpolate(lower, upper, position)


def day_diffs(dates: ColumnOrName) -> Column:
    """Return the days between consecutive dates in an ascending array; the first element is null."""
    return transform(dates, lambda date, index: datediff(date, get(dates, index - 1)))


def array_sum(values: ColumnOrName, data_type: str = "double") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def elementwise_mean(arrays: Sequence[ColumnOrName]) -> Column:
    total = reduce(
        lambda left, right: zip_with(left, right, lambda a, b: a + b),
        map(as_column, arrays),
    )
    return transform(total, lambda value: value / len(arrays))


def array_argmax(values: ColumnOrName) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")
