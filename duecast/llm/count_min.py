"""A count-min sketch that distinguishes unique keys from possible duplicates."""

from __future__ import annotations

import numpy as np

from duecast.llm.arrays import mix64

MAX_COUNT = 2
DEPTH = 3
# With four counters per key in each of three rows, about 1% of unique keys are overestimated.
COUNTERS_PER_KEY = 4


class CountMinSketch:
    """A sketch whose counters saturate at ``MAX_COUNT``. Counts up to that limit are never underestimated."""

    def __init__(self, width: int, depth: int = DEPTH):
        self.counters = np.zeros((depth, max(width, 1)), np.uint8)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge sparse sketches, given as 32-bit keys and their counts. Each key maps to one counter per row."""
        for row, counters in enumerate(self.counters):
            cells, increments = np.unique(
                np.repeat(self._cells(keys, row), counts), return_counts=True
            )
            counters[cells] = np.minimum(counters[cells] + increments, MAX_COUNT)

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        return np.minimum.reduce(
            [
                counters[self._cells(keys, row)]
                for row, counters in enumerate(self.counters)
            ]
        )

    def _cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        hashes = mix64(keys.astype(np.uint64) | np.uint64((row + 1) << 32))
        return (hashes % np.uint64(self.counters.shape[1])).astype(np.int64)
