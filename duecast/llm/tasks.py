"""Shared utilities for corpus jobs: size-bounded text batching, model broadcasting and intermediate tables."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from duecast.llm.arrays import sizes_to_offsets, run_start_mask
from duecast.sources.folders import new_scratch_path

SLICE_BYTES = 2 << 20
# Row count at which a join key is salted. The threshold is low because rows may contain full document texts.
HOT_COPIES = 1_000


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select (doc_id, text), replacing null texts with empty strings."""
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Slice whole texts into batches of about ``slice_bytes``, so task memory is independent of Spark's batch size."""
    offsets = sizes_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    starts = np.flatnonzero(run_start_mask(offsets[:-1] // slice_bytes)).tolist() or [0]
    return map(slice, starts, [*starts[1:], len(texts)])


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to one size-bounded slice of texts at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_text_slices(texts, slice_bytes)]
        )

    return arrow_udf(apply_in_slices, return_type)


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object along with its class definition. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed once and survives executor loss."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class _PickleByValue:
    """Serializes a value with cloudpickle.

    Broadcasts use plain pickle, which would require this package to be installed on the executors.
    """

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
