"""A bounded-size Bloom filter over any number of 64-bit hashes, with no false negatives."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod

from duecast.llm.arrays import from_binary, mix64

PAGE_BITS = 1 << 23
MAX_PAGES = 48
# The false positive rate is about 1 in 40,000 as long as the size limit allows this many bits per key.
BITS_PER_KEY, PROBES = 32, 6


class BloomFilter:
    """Blocked Bloom filter. All bits of a key are in one page, so pages can be built in parallel."""

    def __init__(self, keys: DataFrame):
        num_pages = min(
            max(math.ceil(keys.count() * BITS_PER_KEY / PAGE_BITS), 1), MAX_PAGES
        )
        paged_keys = (
            keys.toDF("key").distinct().withColumn("page", pmod("key", num_pages))
        )
        bitmaps = (
            paged_keys.groupBy("page")
            .applyInArrow(_build_page, "page bigint, bits binary")
            .toArrow()
        )
        self.pages = np.zeros((num_pages, PAGE_BITS // 8), np.uint8)
        self.pages[bitmaps["page"].to_numpy()] = from_binary(bitmaps["bits"], np.uint8)[
            0
        ].reshape(-1, PAGE_BITS // 8)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        indices = np.arange(len(keys))
        for probe in range(PROBES):
            bits = _bit_positions(keys[indices], probe)
            indices = indices[
                self.pages[keys[indices] % len(self.pages), bits >> 3] >> (bits & 7) & 1
                == 1
            ]
        return indices


def _bit_positions(keys: np.ndarray, probe: int) -> np.ndarray:
    return (
        mix64(keys.view(np.uint64) + np.uint64(probe)) % np.uint64(PAGE_BITS)
    ).astype(np.int64)


def _build_page(keys: pa.Table) -> pa.Table:
    is_set = np.zeros(PAGE_BITS, bool)
    for probe in range(PROBES):
        is_set[_bit_positions(keys["key"].to_numpy(), probe)] = True
    return pa.table(
        {
            "page": keys["page"][:1],
            "bits": [np.packbits(is_set, bitorder="little").tobytes()],
        }
    )
