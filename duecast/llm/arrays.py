"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive numbers evenly.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit hashes so that each output bit depends on every input bit."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> 32)) * GOLDEN_RATIO_64
    return hashes ^ (hashes >> 32)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Serialize each row's values as one byte string."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(
    rows: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string array. Null rows are treated as empty."""
    rows = pc.fill_null(rows.cast(pa.large_binary()), b"")
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    if not len(rows):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, rows.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
