"""Arrow-based utilities for running NumPy kernels over Spark partitions."""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import BinaryType, StructType

from duecast.sources.folders import checkpoint_frame, get_shared_root
from duecast.sources.schemas import ID, INT, TEXT, build_schema

# Maximum number of partial sums merged at once for each key.
FAN_IN = 16

# A block is one Spark row holding many Arrow-serialized rows. Spark caches it and passes it to a task as a
# single value, which makes scanning narrow rows several times cheaper. It is identified by its first ``row_id``.
BLOCKS = build_schema(block=BinaryType(), first_row=ID)
BLOCK_ROWS = 50_000
# Packed matrices are transposed in tiles of this many rows so that each tile fits in the CPU cache.
TILE_ROWS = 1_024

_PARTIAL_SUMS = build_schema(key=TEXT, lane=INT, sums=BinaryType())
# Sentinel ``lane`` value for state arrays carried over to the next job.
_KEPT = -1


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a column to a vector, or equal-length lists to a rows x width matrix. Nulls become NaN."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a width x rows matrix to an Arrow array with one list per row. NaN becomes null."""
    width, num_rows = matrix.shape
    values = pa.array(matrix.T.ravel(), from_pandas=True)
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, values
    )


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Pack a width x rows matrix into one binary value per row, which Spark transfers much faster than a list."""
    width, num_rows = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * width * matrix.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.T.tobytes())]
    return pa.Array.from_buffers(pa.binary(), num_rows, buffers)


def unpack_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Return a zero-copy rows x width view of a column created by ``pack_matrix``."""
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    start, stop = np.frombuffer(offsets, np.int32)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:stop], dtype).reshape(len(column), -1)


class Batch:
    """A row selection over an Arrow record batch. Columns are decoded lazily; matrices are width x rows.

    ``notes`` is a small side table attached to the block that the rows came from.
    """

    def __init__(
        self,
        record_batch: pa.RecordBatch,
        rows: np.ndarray | None = None,
        team: int = 0,
        notes: pa.Table | None = None,
    ) -> None:
        self._arrow = record_batch
        self._rows = rows
        self.team = team
        self.notes = notes
        self._decoded: dict[str, Any] = {}

    def __len__(self) -> int:
        return self._arrow.num_rows if self._rows is None else len(self._rows)

    def __contains__(self, name: str) -> bool:
        return name in self._arrow.schema.names

    def __getitem__(self, name: str) -> np.ndarray:
        return self._decode(name, to_numpy)

    def unpacked(self, name: str, dtype: type) -> np.ndarray:
        return self.cached(name, lambda: self.unpacked_copy(name, dtype))

    def unpacked_copy(self, name: str, dtype: type) -> np.ndarray:
        """Like ``unpacked``, but return a new matrix that is safe to modify."""
        values = unpack_matrix(self._arrow.column(name), dtype)
        matrix = np.empty((values.shape[1], len(self)), dtype)
        for start in range(0, len(self), TILE_ROWS):
            tile = slice(start, start + TILE_ROWS)
            matrix[:, tile] = (
                values[tile]
                if self._rows is None
                else values.take(self._rows[tile], axis=0)
            ).T
        return matrix

    def column(self, name: str) -> pa.Array:
        return (
            self._arrow[name]
            if self._rows is None
            else self._arrow[name].take(self._rows)
        )

    def cached(self, name: str, compute_fn: Callable[[], Any]) -> Any:
        if name not in self._decoded:
            self._decoded[name] = compute_fn()
        return self._decoded[name]

    def where(self, mask: np.ndarray) -> Batch:
        if mask.all():
            return self
        return Batch(
            self._arrow,
            np.flatnonzero(mask) if self._rows is None else self._rows[mask],
            notes=self.notes,
        )

    def with_notes(self, notes: pa.Table) -> Batch:
        return Batch(self._arrow, self._rows, self.team, notes)

    def to_table(self, **extra_columns: pa.Array | np.ndarray) -> pa.Table:
        """Return the selected rows as an Arrow table, adding or replacing the given columns."""
        selected = self._arrow if self._rows is None else self._arrow.take(self._rows)
        return pa.table(
            dict(zip(selected.schema.names, selected.columns)) | extra_columns
        )

    def joined_with(self, table: pa.Table, keys: Sequence[str]) -> Batch:
        [joined] = (
            self.to_table()
            .join(table, list(keys), use_threads=False)
            .combine_chunks()
            .to_batches()
        )
        return Batch(joined, team=self.team)

    def _decode(
        self, name: str, decoder: Callable[[pa.Array], np.ndarray]
    ) -> np.ndarray:
        def decode_column() -> np.ndarray:
            values = decoder(self._arrow.column(name))
            return np.ascontiguousarray(
                (values if self._rows is None else values.take(self._rows, axis=0)).T
            )

        return self.cached(name, decode_column)


PartialSumsFn = Callable[[Batch], Iterable[tuple[str, np.ndarray]]]
# Maps (key, total, state from the previous job) to (result to collect, state for the next job).
FinalizeFn = Callable[
    [str, np.ndarray, np.ndarray | None], tuple[Any, np.ndarray | None]
]


@dataclass(frozen=True)
class CachedBlocks:
    """Blocks cached on the executors for repeated scans. By default nothing is written and lost blocks are recomputed.

    Backed by an RDD, which passes its bytes to a task directly, whereas a DataFrame would copy them several times.
    """

    sparkSession: SparkSession
    rdd: RDD

    @classmethod
    def of(
        cls,
        blocks: BatchSource,
        matrix_fns: Mapping[str, Callable[[Batch], np.ndarray]],
        checkpoint: bool,
    ) -> CachedBlocks:
        """Cache the blocks with one packed column per entry in ``matrix_fns``. ``checkpoint`` truncates the lineage."""
        spark = blocks.sparkSession
        # Broadcast the functions; as part of the lineage they would be resent with every later pass.
        broadcast_fns = spark.sparkContext.broadcast(cloudpickle.dumps(matrix_fns))

        def add_matrix_columns(partition: Iterator[tuple]) -> Iterator[tuple]:
            functions = pickle.loads(broadcast_fns.value)
            for batch in _read_cached_blocks(partition):
                yield from _batches_to_tuples(
                    [_serialize_block([_with_matrices(batch, functions)])]
                )

        rdd = blocks.rdd.mapPartitions(add_matrix_columns)
        # Rewrap as a plain RDD: a mapped RDD references its ancestors, which prevents cleanup of their checkpoints.
        rdd = RDD(rdd._jrdd, rdd.context, rdd._jrdd_deserializer).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        if checkpoint:
            get_shared_root(spark)
            rdd.checkpoint()
        rdd.count()
        return cls(spark, rdd)

    def to_frame(self) -> DataFrame:
        return self.sparkSession.createDataFrame(self.rdd, BLOCKS, verifySchema=False)

    def unpersist(self) -> None:
        self.rdd.unpersist()


BatchSource = DataFrame | CachedBlocks


def sum_arrays(
    frame: BatchSource, num_partitions: int, partial_sums_fn: PartialSumsFn
) -> dict[str, np.ndarray]:
    """Sum by key the arrays that ``partial_sums_fn`` yields for each batch of ``frame``. Results are flattened."""
    return sum_and_finish(
        frame,
        num_partitions,
        partial_sums_fn,
        lambda key, total, previous_state: (total, None),
    )[0]


def sum_and_finish(
    frame: BatchSource,
    num_partitions: int,
    partial_sums_fn: PartialSumsFn,
    finalize_fn: FinalizeFn,
    num_teams: int = 1,
    previous_state_df: DataFrame | None = None,
    keep: bool = False,
    keys: int | None = None,
) -> tuple[dict[str, Any], DataFrame | None]:
    """Sum arrays by key, as in ``sum_arrays``, and apply ``finalize_fn`` to each total.

    Uses tree aggregation: each task sums its own batches, then shuffles partitioned by key merge ``FAN_IN`` partial
    sums at a time. The task that completes a sum finalizes it, and only that result is collected. Sums are taken in
    a fixed order, so reruns are bitwise identical.

    With ``keep``, the state arrays are checkpointed and returned for use as the next job's ``previous_state_df``.
    Each of the ``num_teams`` teams (groups of tasks) reads all blocks and should yield only its own keys. ``keys`` is
    the number of keys with large sums, if known, and avoids launching merge tasks that would receive none.
    """

    def sums_to_table(
        sums: dict[str, np.ndarray],
        lane: int,
        is_final: bool,
        state: Mapping[str, np.ndarray],
    ) -> pa.Table:
        if not is_final:
            return _rows_to_table(
                [(key, lane, total.tobytes()) for key, total in sums.items()]
            )
        finalized = {
            key: finalize_fn(key, total, state.get(key)) for key, total in sums.items()
        }
        state_rows = [
            (key, _KEPT, array.tobytes())
            for key, (_, array) in finalized.items()
            if keep and array is not None
        ]
        return _rows_to_table(
            [
                (key, lane, pickle.dumps(result))
                for key, (result, _) in finalized.items()
            ]
            + state_rows
        )

    def sum_partition(batches: Iterator[Batch]) -> Iterator[pa.RecordBatch]:
        sums = sum_arrays_by_key(
            pair for batch in batches for pair in partial_sums_fn(batch)
        )
        yield from sums_to_table(
            sums, TaskContext.get().partitionId() % num_partitions, not merge_levels, {}
        ).to_batches()

    def make_merge_fn(
        is_final: bool,
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums_by_lane = defaultdict(list)
            for lane, key, sums in sorted(
                _iter_partial_sums(batches), key=lambda entry: entry[0]
            ):
                sums_by_lane[_KEPT if lane == _KEPT else lane // fan_in].append(
                    (key, sums)
                )
            state = dict(sums_by_lane.pop(_KEPT, ()))
            for target_lane, sums in sums_by_lane.items():
                yield from sums_to_table(
                    sum_arrays_by_key(sums), target_lane, is_final, state
                ).to_batches()

        return merge_partition

    merge_levels = max(
        _count_merge_levels(num_partitions), int(previous_state_df is not None)
    )
    fan_in = FAN_IN
    num_tasks = min(
        num_partitions * num_teams,
        (keys or math.inf) * math.ceil(num_partitions / fan_in),
    )
    sums_df = _map_partitions(frame, sum_partition, _PARTIAL_SUMS, num_teams)
    for remaining_levels in reversed(range(merge_levels)):
        if remaining_levels:
            shuffled_df = sums_df.repartition(
                num_tasks, "key", expr(f"lane DIV {fan_in}")
            )
        else:
            shuffled_df = (
                sums_df
                if previous_state_df is None
                else sums_df.union(previous_state_df)
            ).repartition(num_tasks, "key")
        sums_df = shuffled_df.mapInArrow(
            make_merge_fn(not remaining_levels), _PARTIAL_SUMS
        )
    if not keep:
        return _collect_results(sums_df), None
    sums_df = checkpoint_frame(sums_df)
    return _collect_results(sums_df.where(f"lane != {_KEPT}")), sums_df.where(
        f"lane = {_KEPT}"
    )


def in_one_task(
    frame: BatchSource,
    compute_fn: Callable[[list[Batch]], dict[str, Any]],
    num_teams: int,
) -> dict[str, Any]:
    """What each of ``teams`` makes of all batches of a frame with one partition; nothing if it has no rows."""

    def process_partition(batches: Iterator[Batch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            yield from _rows_to_table(
                [
                    (key, 0, pickle.dumps(result))
                    for key, result in compute_fn(all_batches).items()
                ]
            ).to_batches()

    return _collect_results(
        _map_partitions(frame, process_partition, _PARTIAL_SUMS, num_teams)
    )


def map_batches(
    frame: BatchSource, function: Callable[[Batch], pa.Table], schema: StructType
) -> DataFrame:
    """Apply ``function`` to each batch of ``frame``, which may hold rows or blocks, and return the output rows."""
    column_names = schema.names

    def process_partition(batches: Iterator[Batch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch).select(column_names).to_batches()

    return _map_partitions(frame, process_partition, schema)


def to_blocks(
    frame: DataFrame,
    matrix_fns: Mapping[str, Callable[[Batch], np.ndarray]] | None = None,
) -> DataFrame:
    """Serialize rows or existing blocks into blocks, adding one packed column per entry in ``matrix_fns``."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = []
        for batch in _opened(batches):
            tables.append(_with_matrices(batch, matrix_fns or {}))
            if sum(map(len, tables)) >= BLOCK_ROWS:
                yield _serialize_block(tables)
                tables = []
        if tables:
            yield _serialize_block(tables)

    return frame.mapInArrow(build_blocks, BLOCKS)


def sum_by_keys(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Pre-aggregate a task's output before a shuffle: per key, count the ``rows`` and sum the other columns."""
    value_columns = [name for name in table.column_names if name not in keys]
    aggregates = [(keys[0], "count"), *[(name, "sum") for name in value_columns]]
    return (
        table.group_by(list(keys), use_threads=False)
        .aggregate(aggregates)
        .rename_columns([*keys, "rows", *value_columns])
    )


def sum_arrays_by_key(pairs: Iterable[tuple[str, np.ndarray]]) -> dict[str, np.ndarray]:
    sums: dict[str, np.ndarray] = {}
    for key, values in pairs:
        if key in sums:
            sums[key] += np.ravel(values)
        else:
            sums[key] = np.array(values, np.float64).ravel()
    return sums


def deterministic_uniform(row_ids: np.ndarray, stream: int) -> np.ndarray:
    """Return a value in [0, 1) per row that depends only on its id and ``stream``, so task retries reproduce it."""
    # The output function of SplitMix64 (Steele, Lea and Flood 2014).
    mixed = row_ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(stream)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> 31)) >> 11) / float(1 << 53)


def _with_matrices(
    batch: Batch, matrix_fns: Mapping[str, Callable[[Batch], np.ndarray]]
) -> pa.Table:
    return batch.to_table(
        **{
            name: pack_matrix(matrix_fn(batch))
            for name, matrix_fn in matrix_fns.items()
        }
    )


def _serialize_block(tables: Sequence[pa.Table]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, tables[0].schema) as writer:
        writer.write_table(pa.concat_tables(tables).combine_chunks())
    first_row_id = (
        tables[0]["row_id"][0].as_py() if "row_id" in tables[0].column_names else None
    )
    payload = sink.getvalue()
    block = pa.Array.from_buffers(
        pa.binary(),
        1,
        [None, pa.py_buffer(np.array([0, payload.size], np.int32)), payload],
    )
    return pa.record_batch(
        {"block": block, "first_row": pa.array([first_row_id], pa.int64())}
    )


def _count_merge_levels(num_lanes: int) -> int:
    return (
        1 + _count_merge_levels(math.ceil(num_lanes / FAN_IN)) if num_lanes > 1 else 0
    )


def _map_partitions(
    source: BatchSource,
    function: Callable[[Iterator[Batch]], Iterator[pa.RecordBatch]],
    schema: StructType,
    num_teams: int = 1,
) -> DataFrame:
    if not isinstance(source, CachedBlocks):
        return _replicate_per_team(source, num_teams).mapInArrow(
            lambda batches: function(_opened(batches)), schema
        )
    num_partitions = source.rdd.getNumPartitions()

    def process_partition(
        partition_index: int, blocks: Iterator[tuple]
    ) -> Iterator[tuple]:
        return _batches_to_tuples(
            function(_read_cached_blocks(blocks, partition_index // num_partitions))
        )

    replicated_rdd = (
        source.rdd.context.union([source.rdd] * num_teams)
        if num_teams > 1
        else source.rdd
    )
    return source.sparkSession.createDataFrame(
        replicated_rdd.mapPartitionsWithIndex(process_partition),
        schema,
        verifySchema=False,
    )


def _read_cached_blocks(blocks: Iterable[tuple], team: int = 0) -> Iterator[Batch]:
    return (
        Batch(record_batch, team=team)
        for block, _ in blocks
        for record_batch in pa.ipc.open_stream(block)
    )


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*[column.to_pylist() for column in batch.columns])
    )


def _replicate_per_team(frame: DataFrame, num_teams: int) -> DataFrame:
    if num_teams == 1:
        return frame
    return reduce(
        DataFrame.union,
        [frame.selectExpr("*", f"{team} AS team") for team in range(num_teams)],
    )


def _opened(batches: Iterable[pa.RecordBatch]) -> Iterator[Batch]:
    for record_batch in batches:
        column_names = record_batch.schema.names
        if "block" in column_names:
            for i, block in enumerate(record_batch["block"]):
                team = record_batch["team"][i].as_py() if "team" in column_names else 0
                notes = (
                    pa.Table.from_struct_array(record_batch["notes"][i].values)
                    if "notes" in column_names
                    else None
                )
                yield from (
                    Batch(block_batch, None, team, notes)
                    for block_batch in pa.ipc.open_stream(block.as_buffer())
                )
        elif record_batch.num_rows:
            yield Batch(record_batch)


def _rows_to_table(rows: Sequence[tuple[str, int, bytes]]) -> pa.Table:
    types = {"key": pa.string(), "lane": pa.int32(), "sums": pa.binary()}
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], types[name])
            for i, name in enumerate(types)
        }
    )


def _iter_partial_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, str, np.ndarray]]:
    for batch in batches:
        sums = [np.frombuffer(value.as_buffer(), np.float64) for value in batch["sums"]]
        yield from zip(batch["lane"].to_pylist(), batch["key"].to_pylist(), sums)


def _collect_results(results_df: DataFrame) -> dict[str, Any]:
    table = results_df.toArrow()
    return dict(
        zip(table["key"].to_pylist(), map(pickle.loads, table["sums"].to_pylist()))
    )
