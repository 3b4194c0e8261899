"""Assemble a model's feature vector from DataFrame columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, concat, expr, transform
from pyspark.sql.types import BooleanType, NumericType

from duecast.features.segments import DIMENSIONS, segment_feature_names
from duecast.functions.arrays import string_array_literal

# The array column of a row's active one-hot feature names, and the source columns of those features.
INDICATORS = "indicators"
ONE_HOT_COLUMNS = (
    "gender",
    "age",
    "id_province",
    "cell_province",
    "user_beha_max_type",
    "user_beha_min_type",
)

# These share a prefix with one-hot feature names, but must exist as columns.
_SEGMENT_STATISTICS = {
    name
    for dimension in DIMENSIONS
    for name in segment_feature_names(dimension).values()
}


class MissingFeaturesError(ValueError):
    """Raised when the input is missing features that a model requires."""


def feature_vector(df: DataFrame, names: Sequence[str]) -> Column:
    """Build an array of doubles, reading each name from its numeric column or as a 0/1 flag from ``INDICATORS``."""
    types = {field.name: field.dataType for field in df.schema}
    prefixes = (
        tuple(f"{column}_" for column in ONE_HOT_COLUMNS) if INDICATORS in types else ()
    )

    def is_indicator(name: str) -> bool:
        return (
            name.startswith(prefixes)
            and name not in types
            and name not in _SEGMENT_STATISTICS
        )

    def is_numeric(name: str) -> bool:
        return isinstance(types.get(name), (NumericType, BooleanType))

    if missing := [
        name for name in names if not (is_numeric(name) or is_indicator(name))
    ]:
        raise MissingFeaturesError(
            f"the input has no numeric column for: {', '.join(missing)}"
        )
    arrays = [
        (_indicator_array if are_indicators else _numeric_array)(list(group))
        for are_indicators, group in groupby(names, is_indicator)
    ]
    return arrays[0] if len(arrays) == 1 else concat(*arrays, _numeric_array([]))


def _numeric_array(columns: Sequence[str]) -> Column:
    casts = ", ".join(f"double(`{column.replace('`', '``')}`)" for column in columns)
    return expr(f"array({casts})").cast("array<double>")


def _indicator_array(names: Sequence[str]) -> Column:
    """Build a 0/1 array indicating which of ``names`` are in ``INDICATORS``.

    Uses ``transform`` because hundreds of separate expressions would generate a method too large for the JVM to compile.
    """
    return transform(
        string_array_literal(names),
        lambda name: array_contains(INDICATORS, name).cast("double"),
    )
