"""Deterministic pseudo-random values hashed from a row's key, stable across task retries and row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from duecast.functions import ColumnOrName


def seeded_hash(key: ColumnOrName, seed: int | str) -> Column:
    """Return a 64-bit hash for ordering keys pseudo-randomly; different seeds give independent orderings."""
    return xxhash64(lit(str(seed)), key)


def uniform(key: ColumnOrName, seed: int | str) -> Column:
    """Map each key to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(seeded_hash(key, seed), 11) / float(1 << 53)


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns whose type does not contain a map or a variant."""
    return [
        col(f"`{field.name.replace('`', '``')}`")
        for field in df.schema
        if _is_hashable_type(field.dataType)
    ]


def row_salt(df: DataFrame) -> Column:
    """Return a salt for skewed keys: a hash of the row's contents, plus its partition id to spread exact duplicates."""
    return xxhash64(spark_partition_id(), *hashable_columns(df))


def _is_hashable_type(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable_type(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable_type(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
