"""Range-partitioned Parquet files that support file pruning and page skipping for key lookups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from duecast.functions.hashing import row_salt
from duecast.sources.folders import store

# Maximum number of keys pushed down to a scan, where Parquet checks them against each page's min/max statistics.
MAX_PUSHDOWN_KEYS = 2_000


def write_range_partitioned(
    df: DataFrame, keys: Sequence[str], num_partitions: int, folder: str
) -> DataFrame:
    """Write evenly sized, sorted files and a per-file min/max index of the first key. Salting splits hot keys."""
    partitioned_df = (
        df.withColumn("_scatter", row_salt(df))
        .repartitionByRange(num_partitions, *keys, "_scatter")
        .drop("_scatter")
    )
    written_df = store(partitioned_df.sortWithinPartitions(*keys), folder)
    key_col = col(keys[0])
    stats_exprs = [
        F.min(key_col).alias("low"),
        F.max(key_col).alias("high"),
        bool_or(key_col.isNull()).alias("has_null"),
    ]
    written_df.groupBy("_metadata.file_name").agg(*stats_exprs).repartition(
        1
    ).write.parquet(f"{folder}.ranges")
    return written_df


def find_files_for_keys(folder: str, keys_df: DataFrame) -> list[str]:
    """Return the ``write_range_partitioned`` files whose range covers a key in ``keys_df``, without collecting keys."""
    file_stats = keys_df.sparkSession.read.parquet(f"{folder}.ranges").toArrow()
    files_with_nulls = file_stats.filter(file_stats["has_null"]).select(["file_name"])
    file_stats = file_stats.drop_null()
    min_keys = file_stats["low"].to_numpy()
    max_keys = file_stats["high"].to_numpy()
    file_names = file_stats.select(["file_name"])

    def match_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.sort(batch.column(0).drop_null().to_numpy(zero_copy_only=False))
            yield from file_names.filter(
                np.searchsorted(keys, min_keys)
                < np.searchsorted(keys, max_keys, "right")
            ).to_batches()
            yield from (
                files_with_nulls.to_batches() if batch.column(0).null_count else ()
            )

    return [
        f"{folder}/{name}"
        for [name] in keys_df.mapInArrow(match_files, "file_name string")
        .distinct()
        .collect()
    ]


def build_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a predicate on the keys in ``keys_df`` for page skipping. Matches all rows if there are too many keys."""
    [key_name] = keys_df.columns
    keys = [key for [key] in keys_df.distinct().limit(MAX_PUSHDOWN_KEYS + 1).collect()]
    if len(keys) > MAX_PUSHDOWN_KEYS:
        return lit(True)
    return col(key_name).isin([key for key in keys if key is not None]) | (
        col(key_name).isNull() & lit(None in keys)
    )
