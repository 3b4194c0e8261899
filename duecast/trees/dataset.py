"""The training set: binned rows, evenly partitioned across the cluster and checkpointed."""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import cached_property, partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, StructType

from duecast.features.vectors import feature_vector
from duecast.functions import ColumnOrName, as_column
from duecast.functions.aggregates import row_count
from duecast.operators.joins import salted_join
from duecast.sources.folders import checkpoint_frame, release_unused
from duecast.sources.schemas import ID, NUMBER, build_schema
from duecast.trees import batches
from duecast.trees.batches import (
    Batch,
    CachedBlocks,
    BatchSource,
    PartialSumsFn,
    map_batches,
    pack_matrix,
    sum_by_keys,
    to_blocks,
)
from duecast.trees.binning import Bins, fit_bins
from duecast.trees.settings import BinningSettings
from duecast.trees.sparse import SparseFeatures, SparseFeatureMatrix

# Rows in this part are always used for training. Any other part can serve as a model's validation set.
TRAIN_PART = -1
VALIDATION_PART = 0

# Below this row count, a partition spends more time sending its histograms than computing them.
ROWS_WORTH_A_PARTITION = 50_000
BYTES_PER_PARTITION = 256 << 20
MAX_SHIPPED_ROWS = 50_000
# Stored scores can be many times larger than their rows, so they are only cached. After this many consecutive cached
# versions, the next one is checkpointed to limit recomputation if an executor is lost.
MAX_CACHED_VERSIONS = 32

_BIN_COLUMNS = {
    np.dtype(dtype): f"{dtype}_bins" for dtype in ("uint8", "uint16", "uint32")
}


class PartitionedRows(NamedTuple):
    """The input to a pass over the data: rows or blocks, with a known partition count."""

    frame: BatchSource
    partitions: int
    prepare: Callable[[Batch], Batch] = lambda batch: batch

    def sum(self, partial_sums_fn: PartialSumsFn) -> dict[str, np.ndarray]:
        return batches.sum_arrays(
            self.frame, self.partitions, self._prepared(partial_sums_fn)
        )

    def sum_and_finish(
        self, partial_sums_fn: PartialSumsFn, *options
    ) -> tuple[dict[str, Any], DataFrame | None]:
        return batches.sum_and_finish(
            self.frame, self.partitions, self._prepared(partial_sums_fn), *options
        )

    def in_one_task(
        self, compute: Callable[[list[Batch]], dict[str, Any]], num_task_groups: int
    ) -> dict[str, Any]:
        prepare = self.prepare
        return batches.in_one_task(
            self.frame,
            lambda all_batches: compute(list(map(prepare, all_batches))),
            num_task_groups,
        )

    def map(self, func: Callable[[Batch], pa.Table], schema: StructType) -> DataFrame:
        return map_batches(self.frame, self._prepared(func), schema)

    def _prepared(self, func: Callable[[Batch], Any]) -> Callable[[Batch], Any]:
        prepare = self.prepare
        return lambda batch: func(prepare(batch))


def holdout_part(condition: ColumnOrName) -> Column:
    """Build a ``part`` column that assigns rows matching ``condition`` to a single validation set."""
    return when(as_column(condition), VALIDATION_PART).otherwise(TRAIN_PART)


def get_binned_features(batch: Batch) -> np.ndarray | SparseFeatureMatrix:
    if "ones" not in batch:
        return _get_dense_bins(batch)
    return batch.cached(
        "ones",
        lambda: SparseFeatureMatrix(_get_dense_bins(batch), batch.column("ones")),
    )


def get_boundary_groups(batch: Batch) -> pa.Array:
    """Return a block's first and last groups, which may span other blocks."""
    return batch.column("group").take([0, len(batch) - 1]).unique()


class TrainingSet:
    """Binned, cached training data. Use it as a context manager so that the cache is released on exit.

    Args:
        df: The input rows. Scanned three times, so persist or checkpoint it if it is expensive to compute.
        features: Names of numeric or indicator columns; nulls are kept as missing values.
        sparse: Any number of additional binary features, of which only the nonzero entries are stored.
        label: A numeric column or, for ``fit_forests``, an array with one entry per target.
        key: A unique integer row ID. Used for partitioning and sampling, so large groups cannot cause skew.
        part: ``TRAIN_PART``, or the index of the row's validation set or fold.
        group: The ranking group. If set, rows are sorted by group and stored in balanced range partitions.
        start: An array of initial raw scores that boosting continues from.
        outputs: The number of scores or labels per row, used to choose the partition count.
        keep_values: Whether to keep the raw ``features`` values alongside the bins.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: ColumnOrName,
        *,
        sparse: SparseFeatures | None = None,
        key: ColumnOrName = "listing_id",
        weight: ColumnOrName | None = None,
        part: ColumnOrName | None = None,
        group: ColumnOrName | None = None,
        start: ColumnOrName | None = None,
        binning: BinningSettings = BinningSettings(),
        outputs: int = 1,
        keep_values: bool = False,
    ) -> None:
        is_array = isinstance(df.select(label).schema[0].dataType, ArrayType)
        columns = {
            "row_id": as_column(key).cast("bigint"),
            "label": as_column(label).cast("array<double>" if is_array else "double"),
            "weight": (
                lit(1.0)
                if weight is None
                else coalesce(as_column(weight).cast("double"), lit(1.0))
            ),
            "part": lit(TRAIN_PART) if part is None else as_column(part).cast("int"),
            **{
                name: as_column(value)
                for name, value in {"group": group, "start": start}.items()
                if value is not None
            },
        }
        base_columns = [value.alias(name) for name, value in columns.items()]
        num_rows, num_train_rows = _count_rows(df.select(base_columns))
        sparse_columns = [col(sparse.column).alias("ones")] if sparse else []
        vectors_df = df.select(
            *base_columns,
            *sparse_columns,
            feature_vector(df, features).alias("features"),
        )
        # If every row belongs to a fold, fit the bins on all rows and share them across folds.
        binning_df = df.where(columns["part"] == TRAIN_PART) if num_train_rows else df
        bins = fit_bins(
            binning_df, features, columns["row_id"], num_train_rows or num_rows, binning
        )
        bins = (
            replace(bins, indicators=sparse.vocabulary.rows.count()) if sparse else bins
        )

        retained_fields = [
            field
            for field in vectors_df.schema
            if keep_values or field.name != "features"
        ]
        self.schema = StructType(
            [
                *retained_fields,
                *build_schema(**{_BIN_COLUMNS[bins.dtype]: BinaryType()}),
            ]
        )
        binned_df = map_batches(vectors_df, partial(_with_bins, bins), self.schema)
        self.bins = bins
        self.sparse = sparse
        self.columns = list(columns)
        num_nonzeros = (
            df.agg(zeroifnull(F.sum(array_size(sparse.column)))).first()[0]
            if sparse
            else 0
        )
        size_bytes = (
            num_rows * (len(features) * bins.dtype.itemsize + 8 * outputs + 32)
            + 4 * num_nonzeros
        )
        self.partitions = _choose_num_partitions(df.sparkSession, num_rows, size_bytes)
        sort_keys = ["row_id"] if group is None else ["group", "row_id"]
        repartition = (
            binned_df.repartition if group is None else binned_df.repartitionByRange
        )
        self.blocks = cached(
            to_blocks(
                repartition(self.partitions, *sort_keys).sortWithinPartitions(
                    *sort_keys
                )
            )
        )
        self._cached: BatchSource = self.blocks
        self._version = 0

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_) -> None:
        self._cached.unpersist()

    @property
    def rows(self) -> PartitionedRows:
        return PartitionedRows(self._cached, self.partitions)

    def sum(self, partial_sums_fn: PartialSumsFn) -> dict[str, np.ndarray]:
        """Aggregate per-batch partial sums in a single pass over the rows."""
        return self.rows.sum(partial_sums_fn)

    def fingerprint(self) -> str:
        """Return a fingerprint of the features and row contents that is independent of partitioning and row order."""
        rows_df = self.rows.map(Batch.to_table, self.schema)
        count, checksum = rows_df.agg(row_count(), bit_xor(xxhash64("*"))).first()
        edges_checksum = zlib.crc32(
            b"".join(edges.tobytes() for edges in self.bins.edges)
        )
        return repr(
            [count, checksum, self.bins.names, edges_checksum, self.bins.indicators]
        )

    def bin_counts(self) -> list[list[int]]:
        """Count training rows per feature and non-missing bin. An all-missing feature gets an empty list."""

        def count_batch(batch: Batch) -> Iterator[tuple[str, list]]:
            train_bins = _get_dense_bins(batch.where(batch["part"] == TRAIN_PART))
            yield "counts", [
                np.bincount(bins, minlength=max_bins) for bins in train_bins
            ]

        num_features = len(self.bins.names)
        max_bins = self.bins.sizes.max()
        counts = (
            self.sum(count_batch)
            .get("counts", np.zeros(num_features * max_bins))
            .reshape(num_features, -1)
            .astype(int)
        )
        return [
            histogram[1:size].tolist() if histogram[1:].any() else []
            for histogram, size in zip(counts, self.bins.sizes)
        ]

    def joined_with(
        self, lookup_df: DataFrame, join_keys: Sequence[str]
    ) -> PartitionedRows:
        """Return the rows joined to ``lookup_df`` on ``join_keys``.

        A small lookup table is shipped in the task closure to avoid a join stage in every pass. A larger one uses
        a salted Spark join.
        """
        table = lookup_df.limit(MAX_SHIPPED_ROWS + 1).toArrow()
        if table.num_rows > MAX_SHIPPED_ROWS:
            joined_df = salted_join(
                map_batches(self.blocks, Batch.to_table, self.schema),
                lookup_df,
                join_keys,
            )
            return PartitionedRows(
                checkpoint_frame(to_blocks(joined_df.coalesce(self.partitions))),
                self.partitions,
            )
        return PartitionedRows(
            self._cached,
            self.partitions,
            lambda batch: batch.joined_with(table, join_keys),
        )

    @cached_property
    def is_one_block(self) -> bool:
        return self.blocks.count() <= 1

    def with_notes(self, metadata_df: DataFrame) -> PartitionedRows:
        """Attach to each block at least the ``metadata_df`` rows for its boundary groups (see ``get_boundary_groups``).

        A small table is shipped in the task closure. A larger one is joined per block, never per row.
        """
        table = metadata_df.limit(MAX_SHIPPED_ROWS + 1).toArrow()
        if table.num_rows <= MAX_SHIPPED_ROWS:
            return PartitionedRows(
                self._cached, self.partitions, lambda batch: batch.with_notes(table)
            )
        block_groups_df = self.rows.map(
            _map_groups_to_block,
            StructType([self.schema["group"], *build_schema(first_row=ID)]),
        )
        metadata_struct = when(col("noted"), struct(metadata_df.columns))
        block_metadata_df = block_groups_df.join(
            metadata_df.withColumn("noted", lit(True)), "group", "left"
        )
        block_metadata_df = block_metadata_df.groupBy("first_row").agg(
            collect_list(metadata_struct).alias("notes")
        )
        return PartitionedRows(
            checkpoint_frame(
                self.blocks.join(block_metadata_df, "first_row").coalesce(
                    self.partitions
                )
            ),
            self.partitions,
        )

    def with_value(
        self, name: str, compute: Callable[[Batch], np.ndarray]
    ) -> Callable[[], DataFrame]:
        """Return a function that builds a DataFrame of row IDs, labels, parts, groups and a computed double column.

        The function reads the blocks as they were when this method was called.
        """
        retained_fields = [
            field
            for field in self.schema
            if field.name in ("row_id", "label", "part", "group")
        ]
        schema = StructType([*retained_fields, *build_schema(**{name: NUMBER})])
        return partial(
            map_batches,
            self.blocks,
            lambda batch: batch.to_table(**{name: compute(batch)}),
            schema,
        )

    def partial_sums(
        self,
        keys: Sequence[str],
        value_cols: Sequence[str],
        transform: Callable[[Batch], pa.Table],
    ) -> DataFrame:
        """Aggregate the output of ``transform`` per batch and key into a ``rows`` count and sums of ``value_cols``."""
        aggregate_fields = build_schema(rows=ID, **dict.fromkeys(value_cols, NUMBER))
        schema = StructType([*[self.schema[key] for key in keys], *aggregate_fields])
        return map_batches(
            self.blocks,
            lambda batch: sum_by_keys(
                transform(batch).select([*keys, *value_cols]), keys
            ),
            schema,
        )

    def store(self, matrix_fns: Mapping[str, Callable[[Batch], np.ndarray]]) -> None:
        """Add or replace packed matrix columns."""
        previous, self._version = self._cached, self._version + 1
        self._cached = CachedBlocks.of(
            previous,
            matrix_fns,
            checkpoint=not self._version % (MAX_CACHED_VERSIONS + 1),
        )
        self.blocks = self._cached.to_frame()
        previous.unpersist()
        if self.partitions > 1:
            # Clean up the histogram shuffle data left by the passes since the previous version.
            release_unused(self.blocks.sparkSession)
        new_columns = [name for name in matrix_fns if name not in self.schema.names]
        self.schema = StructType(
            [*self.schema, *build_schema(**dict.fromkeys(new_columns, BinaryType()))]
        )


def cached(blocks_df: DataFrame) -> DataFrame:
    """Checkpoint and cache, so that a lost executor's blocks are reloaded rather than recomputed."""
    return checkpoint_frame(blocks_df).persist()


def _choose_num_partitions(spark: SparkSession, num_rows: int, size_bytes: int) -> int:
    """Choose one partition per core that has enough work, adding more only to keep partitions small enough to cache.

    The count is kept low because each partition sends its own histograms.
    """
    useful_partitions = math.ceil(num_rows / ROWS_WORTH_A_PARTITION)
    cores = spark.sparkContext.defaultParallelism
    # Use all cores if the remainder is too small for a second task group and would otherwise sit idle.
    busy_cores = cores if useful_partitions > max(cores / 2, 1) else useful_partitions
    min_partitions = max(busy_cores, math.ceil(size_bytes / BYTES_PER_PARTITION), 1)
    # Round up to a multiple of the core count, since a partial last wave of tasks takes as long as a full one.
    rounded_partitions = math.ceil(min_partitions / cores) * cores
    return (
        rounded_partitions
        if rounded_partitions <= useful_partitions
        else min_partitions
    )


def _with_bins(bins: Bins, batch: Batch) -> pa.Table:
    return batch.to_table(
        **{_BIN_COLUMNS[bins.dtype]: pack_matrix(bins.assign(batch["features"]))}
    )


def _get_dense_bins(batch: Batch) -> np.ndarray:
    return next(
        batch.unpacked(name, dtype)
        for dtype, name in _BIN_COLUMNS.items()
        if name in batch
    )


def _map_groups_to_block(block: Batch) -> pa.Table:
    groups = get_boundary_groups(block)
    return pa.table(
        {"group": groups, "first_row": np.full(len(groups), block["row_id"][0])}
    )


def _count_rows(df: DataFrame) -> tuple[int, int]:
    """Return the total and ``TRAIN_PART`` row counts. Raise ``ValueError`` if a required column contains nulls."""
    required_columns = [name for name in df.columns if name != "start"]
    num_rows, num_train_rows, *non_null_counts = df.agg(
        row_count(),
        count_if(col("part") == TRAIN_PART),
        *map(F.count, required_columns),
    ).first()
    if columns_with_nulls := [
        name
        for name, count in zip(required_columns, non_null_counts)
        if count < num_rows
    ]:
        raise ValueError(f"some rows lack a {' or '.join(columns_with_nulls)}")
    return num_rows, num_train_rows
