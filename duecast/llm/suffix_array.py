"""Build a suffix array over one shard of training text and search it for test suffixes.

Suffixes are ranked by prefix doubling (Manber and Myers, 1993). Train and test suffixes are ranked together, so the
binary search compares integer ranks, and computing a match length takes one lookup per doubling level. Runtime
therefore stays near linear even when both inputs contain long runs of the same word.
"""

from __future__ import annotations

import numpy as np

from duecast.llm.arrays import run_start_mask

# End-of-text sentinel. It never matches any token, including another separator.
SEPARATOR = -1


class SuffixSearch:
    """Finds the longest match in ``train`` for every suffix of ``test``.

    Both inputs are arrays of word ids ending with ``SEPARATOR``. ``lengths[i]`` is the length of the longest match
    for the test suffix at ``i``, and ``suffixes[slots[i]]`` is the start position of one such match in ``train``.
    """

    def __init__(self, train: np.ndarray, test: np.ndarray):
        self._ranks = _prefix_doubling_ranks(np.concatenate([train, test]))
        self._test_start = len(train)
        train_ranks, test_ranks = np.split(self._ranks[-1], [len(train)])
        self.suffixes = np.argsort(train_ranks)

        insertion_points = np.searchsorted(train_ranks[self.suffixes], test_ranks)
        neighbours = np.clip(
            [insertion_points - 1, insertion_points], 0, len(train) - 1
        )
        lengths = [
            self._match_lengths(np.arange(len(test)), slots) for slots in neighbours
        ]
        self.slots = np.where(lengths[0] >= lengths[1], *neighbours)
        self.lengths = np.maximum(*lengths)

    def occurrences(
        self, starts: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching index in ``suffixes`` and the match count for test passages known to occur."""
        first = self._furthest(starts, widths, -1)
        return first, self._furthest(starts, widths, len(self.suffixes)) - first + 1

    def _furthest(
        self, starts: np.ndarray, widths: np.ndarray, limit: int
    ) -> np.ndarray:
        """Binary search from a known match towards ``limit`` (exclusive) for the last matching suffix array index."""
        matched = self.slots[starts]
        unmatched = np.full(len(starts), limit)
        while (active := np.abs(unmatched - matched) > 1).any():
            mid = np.where(active, (matched + unmatched) // 2, matched)
            is_match = self._match_lengths(starts, mid) >= widths
            matched = np.where(is_match, mid, matched)
            unmatched = np.where(is_match, unmatched, mid)
        return matched

    def _match_lengths(self, starts: np.ndarray, slots: np.ndarray) -> np.ndarray:
        test_positions = starts + self._test_start
        train_positions = self.suffixes[slots]
        lengths = np.zeros(len(starts), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            lengths[
                ranks[test_positions + lengths] == ranks[train_positions + lengths]
            ] += (1 << level)
        return lengths


def _prefix_doubling_ranks(word_ids: np.ndarray) -> list[np.ndarray]:
    """Rank suffixes by their first 1, 2, 4, ... words until all ranks are unique, re-sorting only the ties."""
    size = len(word_ids)
    tied = np.arange(size)
    ranks = np.zeros(size, np.int32)
    levels = []
    keys = np.where(word_ids == SEPARATOR, tied - size, word_ids)
    while len(tied):
        order = np.argsort(keys)
        tied, keys, positions = tied[order], keys[order], np.arange(len(tied))
        is_start = run_start_mask(keys)
        was_start = run_start_mask(ranks[tied])
        ranks = ranks.copy()
        ranks[tied] += np.maximum.accumulate(
            positions * is_start
        ) - np.maximum.accumulate(positions * was_start)
        tied = tied[~(is_start & np.append(is_start[1:], True))]
        keys = ranks[tied].astype(np.int64) * size + ranks[tied + (1 << len(levels))]
        levels.append(ranks)
    return levels
