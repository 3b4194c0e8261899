"""Running totals and row numbers over groups that are too large for one window partition.

Rows are partitioned into contiguous slices. Each slice is summed independently, a prefix sum over the slice totals
gives each slice its starting offset, and the row-level window runs only within a slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    lit,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from duecast.operators.joins import Lookup
from duecast.sources.folders import checkpoint_frame

SLICE_COLUMN = "_slice"
SLICES_PER_PARTITION = 8


def slice_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``SLICE_COLUMN`` by range-partitioning on ``columns``. Checkpointed because Spark samples the boundaries."""
    return checkpoint_frame(
        df.repartitionByRange(*columns).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def slice_by_hash(df: DataFrame, hash_value: Column) -> DataFrame:
    """Add ``SLICE_COLUMN`` from the leading bits of the 64-bit hash that orders the rows. Needs no range boundaries."""
    num_slices = SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.withColumn(
        SLICE_COLUMN, shiftright(hash_value, 64 - num_slices.bit_length())
    )


def slice_if_large(table: Lookup, columns: Sequence[str]) -> DataFrame:
    """Add ``SLICE_COLUMN`` to a lookup table, using a single slice if it is small enough to broadcast."""
    return (
        table.rows.withColumn(SLICE_COLUMN, lit(0))
        if table.fits_broadcast
        else slice_by_range(table.rows, columns)
    )


def with_running_totals(
    sliced_df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Add ``<value>_running`` (including the current row) and ``<value>_total`` within each group.

    Rows are ordered by ``SLICE_COLUMN`` and then by ``order_by``, which should have no ties. Values must not be null.
    """
    group_window = Window.partitionBy(*group_keys).orderBy(SLICE_COLUMN)
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Prepend a sentinel row with the offsets to each slice to avoid a join or broadcast.
    offset_rows = (
        sliced_df.groupBy(*group_keys, SLICE_COLUMN)
        .agg(*[F.sum(value).alias(value) for value in values])
        .select(
            *group_keys,
            SLICE_COLUMN,
            lit(True).alias("_opens"),
            *[
                zeroifnull(F.sum(value).over(preceding_slices)).alias(
                    f"{value}_running"
                )
                for value in values
            ],
            *[
                F.sum(value).over(all_slices).alias(f"{value}_total")
                for value in values
            ],
        )
    )
    slice_window = Window.partitionBy(*group_keys, SLICE_COLUMN).orderBy(
        desc("_opens"), *order_by
    )
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    columns = {}
    for value in values:
        columns[f"{value}_running"] = first(f"{value}_running").over(
            running_window
        ) + F.sum(value).over(running_window)
        columns[f"{value}_total"] = first(f"{value}_total").over(running_window)
    unioned_df = sliced_df.unionByName(offset_rows, allowMissingColumns=True)
    return unioned_df.withColumns(columns).where(col("_opens").isNull()).drop("_opens")


def with_row_numbers(
    sliced_df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, the 0-based row number within each group."""
    counted_df = with_running_totals(
        sliced_df.withColumn("_rows", lit(1)), group_keys, order_by, ["_rows"]
    )
    data_columns = [column for column in sliced_df.columns if column != SLICE_COLUMN]
    return counted_df.select(
        *data_columns, (col("_rows_running") - 1).alias(output_column)
    )
