"""Vector compression to a few bytes per vector using product quantisation (Jégou, Douze and Schmid 2011).

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest centroid in its
subspace's codebook. Codebooks are trained with k-means over all vectors. Each task builds ball trees once over
bounded blocks of its vectors, and every iteration traverses the stored trees, so only per-centroid sums are shuffled,
never the vectors. All arithmetic uses integers, which makes the result independent of the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    forall,
    greatest,
    lit,
    size,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, LongType

from duecast.llm.anchors import LEAF_SIZE, BallTree
from duecast.llm.arrays import from_binary, to_binary
from duecast.llm.tasks import materialize
from duecast.sources.schemas import build_schema

# A centroid index must fit in one byte.
MAX_CODEBOOK_SIZE = 256


@dataclass(frozen=True)
class QuantizationSettings:
    """Product quantisation parameters.

    ``scale`` converts a component x to the integer floor(scale * x). ``block_components`` and ``leaf_points``
    affect only performance, never the result.
    """

    parts: int = 4
    entries: int = MAX_CODEBOOK_SIZE
    rounds: int = 4
    scale: int = 1024
    block_components: int = 1 << 21
    leaf_points: int = LEAF_SIZE

    def __post_init__(self) -> None:
        if (
            not 1 <= self.entries <= MAX_CODEBOOK_SIZE
            or min(self.parts, self.scale, self.rounds + 1) < 1
        ):
            raise ValueError(
                f"entries must be 1 to {MAX_CODEBOOK_SIZE}, parts and scale positive, and rounds not negative"
            )


class CompressedVectors(NamedTuple):
    """Encoded vectors and their codebooks.

    ``codes`` has vec_id, the passthrough columns, ``code`` and ``error``. ``codebooks`` has shape
    (subspaces, centroids, components).
    """

    codes: DataFrame
    codebooks: np.ndarray
    scale: int

    def decode(self, code: Column) -> Column:
        """Reconstruct the approximate vector for a non-null code."""
        codebooks, scale = self.codebooks, self.scale

        @arrow_udf("array<double>")
        def decode_batch(codes: pa.Array) -> pa.Array:
            centroid_ids, offsets = from_binary(codes, np.uint8)
            components = (
                codebooks[
                    np.arange(len(centroid_ids)) % len(codebooks), centroid_ids
                ].ravel()
                / scale
            )
            vector_offsets = pa.array(offsets * codebooks.shape[2], pa.int32())
            return pa.ListArray.from_arrays(
                vector_offsets, components, mask=codes.is_null()
            )

        return decode_batch(code)


def compress_vectors(
    vectors: DataFrame,
    settings: QuantizationSettings = QuantizationSettings(),
    keep: Sequence[str] = (),
) -> CompressedVectors:
    """Train codebooks on all (vec_id, embedding) rows and encode them. Only the ``keep`` columns are passed through.

    ``code`` has one byte per subvector, and ``error`` is the squared reconstruction error in scaled units.
    Codebooks are initialised from the vectors with the smallest ids (nulls last, ties broken by embedding), so there
    are never more centroids than vectors. A subvector equidistant from two centroids is assigned to the first. Each
    centroid is updated to the floored mean of its cluster, or left unchanged if the cluster is empty. Duplicate rows
    all contribute to training and are all encoded.

    Rows whose vector is null or has a null or non-finite component are dropped. Vectors that are empty or do not have
    the most common dimension (the smaller on ties) are excluded from training and get a null code and error. Raises
    ``ValueError`` if that dimension is not divisible by ``settings.parts``, or if components are large enough that
    the error could overflow 64 bits.
    """
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    finite_df = vectors.where(is_finite).select(
        struct("vec_id", *keep).alias("row"), "embedding"
    )
    width = _most_common_dimension(finite_df, settings)
    valid_df = finite_df.where((size("embedding") == width) & lit(width > 0))

    seed_df = valid_df.orderBy(col("row.vec_id").asc_nulls_last(), "embedding").limit(
        settings.entries
    )
    codebooks = _split_subvectors(
        seed_df.select("embedding").toArrow()["embedding"].combine_chunks(),
        width,
        settings,
    )
    schema = build_schema(
        rows=ArrayType(finite_df.schema["row"].dataType), trees=ArrayType(BinaryType())
    )
    blocks = materialize(
        valid_df.mapInArrow(partial(_build_trees, width, settings), schema),
        "ball-trees",
    )
    for _ in range(settings.rounds if width else 0):
        codebooks = _refine_codebooks(blocks, codebooks)

    schema = build_schema(
        row=finite_df.schema["row"].dataType, code=BinaryType(), error=LongType()
    )
    codes = blocks.mapInArrow(partial(_encode, codebooks), schema)
    invalid_df = finite_df.where((size("embedding") != width) | lit(width == 0)).select(
        "row"
    )
    codes = codes.unionByName(invalid_df, allowMissingColumns=True).select(
        "row.*", "code", "error"
    )
    return CompressedVectors(materialize(codes, "codes"), codebooks, settings.scale)


def _most_common_dimension(df: DataFrame, settings: QuantizationSettings) -> int:
    max_abs = greatest(array_max("embedding"), -array_min("embedding")).cast("double")
    width_stats = df.groupBy(size("embedding").alias("width")).agg(
        count("*").alias("rows"), F.max(max_abs).alias("size")
    )
    width, _, largest = width_stats.where(col("width") > 0).orderBy(
        desc("rows"), "width"
    ).first() or (0, 0, 0)
    if width % settings.parts:
        raise ValueError(
            f"vectors of {width} components cannot be cut into {settings.parts} equal parts"
        )
    if 2 * (largest * settings.scale + 1) * math.sqrt(width) >= math.sqrt(2**63):
        raise ValueError(f"components as large as {largest} need a smaller scale")
    return width


def _split_subvectors(
    vectors: pa.ListArray, width: int, settings: QuantizationSettings
) -> np.ndarray:
    """Scale and floor the vectors, then split them into an array of shape (subspaces, vectors, components)."""
    components = np.floor(
        vectors.flatten().to_numpy().astype(np.float64) * settings.scale
    ).astype(np.int64)
    return (
        components.reshape(len(vectors), settings.parts, width // settings.parts)
        .swapaxes(0, 1)
        .copy()
    )


def _build_trees(
    width: int, settings: QuantizationSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of vectors, with its ``rows`` and its serialized ball ``trees``, one per subspace."""

    def build_block(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows, vectors = (
            pa.concat_arrays([batch[name] for batch in buffered])
            for name in ("row", "embedding")
        )
        trees = [
            BallTree.build(subvectors, settings.leaf_points).to_bytes()
            for subvectors in _split_subvectors(vectors, width, settings)
        ]
        return pa.record_batch(
            {"rows": pa.ListArray.from_arrays([0, len(rows)], rows), "trees": [trees]}
        )

    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(map(len, buffered)) * width >= settings.block_components:
            yield build_block(buffered)
            buffered = []
    if buffered:
        yield build_block(buffered)


def _deserialize_trees(block: pa.ListScalar) -> list[BallTree]:
    return [BallTree.from_bytes(serialized) for serialized in block.as_py()]


def _refine_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one k-means iteration for all codebooks. Only codebook-sized aggregates are collected to the driver."""
    width = codebooks.shape[2]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(codebooks.shape[:2], np.int64)
        sums = np.zeros_like(codebooks)
        for block in (block for batch in batches for block in batch["trees"]):
            for subspace, tree in enumerate(_deserialize_trees(block)):
                block_counts, block_sums = tree.totals(codebooks[subspace])
                counts[subspace] += block_counts
                sums[subspace] += block_sums
        subspace, cluster = np.nonzero(counts)
        sum_lists = pa.ListArray.from_arrays(
            np.arange(len(subspace) + 1, dtype=np.int32) * width,
            sums[subspace, cluster].ravel(),
        )
        yield pa.record_batch(
            {
                "part": subspace,
                "entry": cluster,
                "points": counts[subspace, cluster],
                "sums": sum_lists,
            }
        )

    partials = blocks.select("trees").mapInArrow(
        aggregate_partition,
        "part bigint, entry bigint, points bigint, sums array<bigint>",
    )
    sums = array(*[F.sum(col("sums")[component]) for component in range(width)])
    refined = codebooks.copy()
    for subspace, cluster, cluster_size, cluster_sum in (
        partials.groupBy("part", "entry").agg(F.sum("points"), sums).collect()
    ):
        refined[subspace, cluster] = np.array(cluster_sum) // cluster_size
    return refined


def _encode(
    codebooks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, block in (
        pair for batch in batches for pair in zip(batch["rows"], batch["trees"])
    ):
        centroid_ids, errors = zip(
            *[
                tree.nearest(centroids)
                for tree, centroids in zip(_deserialize_trees(block), codebooks)
            ]
        )
        codes = to_binary(
            np.column_stack(centroid_ids).astype(np.uint8),
            np.arange(len(rows) + 1) * len(codebooks),
        )
        yield pa.record_batch(
            {"row": rows.values, "code": codes.cast(pa.binary()), "error": sum(errors)}
        )
