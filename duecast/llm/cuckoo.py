"""A cuckoo filter over 64-bit digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from __future__ import annotations

import random
from array import array
from collections.abc import Collection

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
EMPTY_SLOT = 0
# An odd number near 2**32 divided by the golden ratio, which spreads fingerprints evenly across buckets.
HASH_MULTIPLIER = 0x9E3779B1


class CuckooFilter:
    """Stores a 16-bit fingerprint per digest in one of two candidate buckets.

    There are no false negatives, and the false positive rate is about 1 in 8,000.
    """

    def __init__(self, slots: bytes):
        self._slots = array("H", slots)
        self.buckets = len(self._slots) // SLOTS_PER_BUCKET

    @classmethod
    def of(cls, digests: Collection[int], buckets: int = 64) -> CuckooFilter:
        """Build a filter from ``digests``. ``buckets`` must be a power of two, and is doubled until they all fit."""
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * buckets))
            if all(map(cuckoo_filter.insert, digests)):
                return cuckoo_filter
            buckets *= 2

    def __contains__(self, digest: int) -> bool:
        fingerprint, buckets = self._locate(digest)
        return self._find(fingerprint, buckets) is not None

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def insert(self, digest: int) -> bool:
        """Insert a digest, returning False on overflow.

        An overflow loses a fingerprint, so the filter must then be rebuilt from its digests.
        """
        fingerprint, buckets = self._locate(digest)
        rng = None
        for _ in range(MAX_KICKS):
            if (slot := self._find(EMPTY_SLOT, buckets)) is not None:
                self._slots[slot] = fingerprint
                return True
            rng = rng or random.Random(digest)
            bucket = rng.choice(buckets)
            slot = bucket * SLOTS_PER_BUCKET + rng.randrange(SLOTS_PER_BUCKET)
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            buckets = (self._other(bucket, fingerprint),)
        return False

    def delete(self, digest: int) -> None:
        """Delete a previously inserted digest. Deleting one never inserted may remove another digest's fingerprint."""
        self._slots[self._find(*self._locate(digest))] = EMPTY_SLOT

    def _locate(self, digest: int) -> tuple[int, tuple[int, ...]]:
        fingerprint = (digest >> 48) % 0xFFFF + 1
        bucket = (digest >> 24) % self.buckets
        return fingerprint, (bucket, self._other(bucket, fingerprint))

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * HASH_MULTIPLIER >> 8)) % self.buckets

    def _find(self, fingerprint: int, buckets: tuple[int, ...]) -> int | None:
        for bucket in buckets:
            start = bucket * SLOTS_PER_BUCKET
            fingerprints = self._slots[start : start + SLOTS_PER_BUCKET]
            if fingerprint in fingerprints:
                return start + fingerprints.index(fingerprint)
        return None
