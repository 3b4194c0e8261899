"""Categorical and one-hot encodings that are fitted once and applied to any cohort."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    lit,
    sort_array,
    when,
)

from duecast.operators.joins import Lookup
from duecast.operators.running import with_row_numbers, slice_if_large
from duecast.sources.folders import checkpoint_frame, store


@dataclass(frozen=True)
class CategoryEncoder:
    """Maps each string column's distinct non-null values to zero-based codes, in code point order."""

    codes: Lookup

    @classmethod
    def learn(
        cls, df: DataFrame, columns: Sequence[str], path: str | None = None
    ) -> CategoryEncoder:
        """Fit the encoder on ``df``. If ``path`` is given, the codes are saved there and read back for use."""
        values = df.unpivot([], list(columns), "field", "value").dropna().distinct()
        return cls(_build_index_lookup(values, ["field"], "value", "code", path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryEncoder:
        return cls(
            Lookup.of(
                spark.read.schema("field string, value string, code int").parquet(path)
            )
        )

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_code``, which is null for a null or unseen value."""
        for column in columns:
            df = self._list_of(column).attach_to(df, [column])
        return df

    def decode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Restore each column from its ``<column>_code``."""
        for column in columns:
            df = self._list_of(column).attach_to(df, [f"{column}_code"])
        return df

    def _list_of(self, column: str) -> Lookup:
        aliased_cols = [col("value").alias(column), col("code").alias(f"{column}_code")]
        return self.codes.narrow(
            lambda codes: codes.where(col("field") == column).select(aliased_cols)
        )


def build_indicator_names(columns: Sequence[str]) -> Column:
    """Return a sparse one-hot encoding as a sorted array of ``<column>_<value>`` names, skipping nulls.

    Names are kept as data because values like ``P01`` and ``p01`` would collide as column names.
    """
    names = [
        concat(lit(f"{column}_"), col(column).cast("string")) for column in columns
    ]
    return sort_array(array_compact(array(*names)))


def fit_vocabulary(df: DataFrame, names_col: str, path: str | None = None) -> Lookup:
    """Return (name, position) for the distinct elements of array ``names_col``, indexed from 0 in code point order."""
    return _build_index_lookup(
        df.select(explode(names_col).alias("name")).distinct(),
        [],
        "name",
        "position",
        path,
    )


def one_hot_encode(
    df: DataFrame, keys: Sequence[str], names_col: str, vocabulary: Lookup
) -> DataFrame:
    """Return the vocabulary size (``width``) and the in-vocabulary ``hot_positions`` and ``hot_names`` per key."""
    indexed_df = vocabulary.attach_to(
        df.select(*keys, explode_outer(names_col).alias("name")), ["name"]
    )
    is_known = col("position").isNotNull()
    return indexed_df.groupBy(*keys).agg(
        lit(vocabulary.rows.count()).alias("width"),
        sort_array(collect_list("position")).alias("hot_positions"),
        sort_array(collect_list(when(is_known, col("name")))).alias("hot_names"),
    )


def _build_index_lookup(
    values: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    index_col: str,
    path: str | None,
) -> Lookup:
    lookup = Lookup.of(values)
    codes = with_row_numbers(
        slice_if_large(lookup, [*group_cols, value_col]),
        group_cols,
        [value_col],
        index_col,
    )
    codes = codes.withColumn(index_col, col(index_col).cast("int"))
    return Lookup(
        store(codes, path) if path else checkpoint_frame(codes), lookup.fits_broadcast
    )
