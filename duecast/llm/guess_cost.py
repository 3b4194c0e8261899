"""Estimate how hard a string is to guess from its minimum-cost segmentation into common password patterns.

Based on zxcvbn (Wheeler, USENIX Security 2016). Matchers find dictionary words, dates, repeats and keyboard walks,
each scored by the bits needed to enumerate it; everything else is scored as brute force. Dynamic programming then
finds the segmentation with the lowest total cost, in time linear in the length of the string.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, groupby
from math import inf, log2
from typing import NamedTuple

# The most frequent words in published lists of leaked passwords, plus common placeholder values.
COMMON_WORDS = """
    password admin welcome login letmein iloveyou monkey dragon master sunshine princess football baseball shadow
    superman batman trustno1 hello freedom whatever secret love summer winter spring autumn root user guest test
    default changeme change example sample dummy placeholder redacted hidden your my the here goes insert enter
    replace token key api access pass string value none null true false todo required optional unknown
""".split()
# Maps leetspeak substitutions and uppercase letters to lowercase letters.
LEET_TRANSLATION = str.maketrans(
    "4@31!05$7" + string.ascii_uppercase, "aaeiiosst" + string.ascii_lowercase
)
# US keyboard rows as (unshifted keys, shifted keys, indent in half-key widths).
KEYBOARD_ROWS = [
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
]
KEY_POSITIONS = {
    key: complex(indent + 2 * column, row)
    for row, (unshifted, shifted, indent) in enumerate(KEYBOARD_ROWS)
    for keys in (unshifted, shifted)
    for column, key in enumerate(keys)
}
ALPHABET_POSITIONS = {
    letter: complex(2 * (index % 26))
    for index, letter in enumerate(string.ascii_letters)
}
NEIGHBOUR_OFFSETS = {2, -2, 1 + 1j, 1 - 1j, -1 + 1j, -1 - 1j}

_DAY = r"(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)?[0-9]{2}"
DATE_REGEX = re.compile(
    rf"(?=({_YEAR}([-./]?){_MONTH}\2{_DAY}|{_DAY}([-./]?){_MONTH}\3{_YEAR}|{_MONTH}([-./]?){_DAY}\4{_YEAR}))"
)
YEAR_REGEX = re.compile(r"(?=((?:19|20)[0-9]{2}))")
REPEAT_REGEX = re.compile(r"(.{1,32}?)\1+", re.DOTALL)
YEARS, DATE_FORMATS = 100, 12
MIN_WORD, MIN_WALK = 2, 3
# Per-segment penalty for the choice of pattern.
SEGMENT_BITS = 1.0
# Segmentation uses a few hundred bytes per character, so longer values are scored in chunks of this size.
STRETCH = 1 << 16


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


class GuessCostEstimator:
    def __init__(self, ranked_words: Sequence[str] = ()):
        """``ranked_words`` is a word list in descending order of frequency, ranked after ``COMMON_WORDS``."""
        self._ranks: dict[str, int] = {}
        for rank, word in enumerate(chain(COMMON_WORDS, ranked_words), start=1):
            self._ranks.setdefault(word.translate(LEET_TRANSLATION), rank)
        self._prefixes = {
            word[:end] for word in self._ranks for end in range(MIN_WORD, len(word) + 1)
        }

    def bits(self, value: str) -> float:
        """Return log2 of the estimated number of guesses for a ``value`` of any length, or 0 if it is empty."""
        chunks = (
            value[start : start + STRETCH] for start in range(0, len(value), STRETCH)
        )
        return sum(
            segment.bits + SEGMENT_BITS
            for chunk in chunks
            for segment in self.cheapest(chunk)
        )

    def cheapest(self, value: str) -> list[Segment]:
        segments_by_end = defaultdict(list)
        for segment in self.matches(value):
            segments_by_end[segment.end].append(segment)
        bits_per_char = brute_force_bits(value)
        costs, best_segment = [0.0], {}
        # The optimal start of a brute-force span does not depend on its end, so tracking one candidate is enough.
        brute_start, brute_base_cost = 0, inf
        for end in range(1, len(value) + 1):
            if (base_cost := costs[-1] - (end - 1) * bits_per_char) < brute_base_cost:
                brute_start, brute_base_cost = end - 1, base_cost
            brute_segment = Segment(
                "brute force", brute_start, end, (end - brute_start) * bits_per_char
            )
            best_segment[end] = min(
                [brute_segment, *segments_by_end.get(end, ())],
                key=lambda segment: costs[segment.start] + segment.bits,
            )
            costs.append(
                costs[best_segment[end].start] + best_segment[end].bits + SEGMENT_BITS
            )
        segments, end = [], len(value)
        while end:
            segments.append(best_segment[end])
            end = best_segment[end].start
        return segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        return chain(
            self._words(value),
            _match_dates(value),
            self._repeats(value),
            _match_key_sequences(value, KEY_POSITIONS),
            _match_key_sequences(value, ALPHABET_POSITIONS),
        )

    def _words(self, value: str) -> Iterator[Segment]:
        normalised = value.translate(LEET_TRANSLATION)
        for start in range(len(value)):
            end = start + MIN_WORD
            while (
                end <= len(value) and (word := normalised[start:end]) in self._prefixes
            ):
                if word in self._ranks:
                    bits = log2(self._ranks[word]) + _variation_bits(value[start:end])
                    yield Segment("word", start, end, bits)
                    if value[end : end + 1] in ("_", "-", ".", " "):
                        yield Segment("word", start, end + 1, bits + 1)
                end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        for match in REPEAT_REGEX.finditer(value):
            unit_length = len(match[1])
            unit_bits = self.bits(match[1])
            for start, end in _prefix_and_suffix_spans(*match.span(), 2 * unit_length):
                yield Segment("repeat", start, end, unit_bits + log2(end - start))


def brute_force_bits(value: str) -> float:
    """Return the brute-force bits per character, assuming the attacker knows the character classes in ``value``."""
    characters = set(value)
    char_classes = [
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.punctuation + " ",
    ]
    alphabet_size = sum(
        len(char_class)
        for char_class in char_classes
        if not characters.isdisjoint(char_class)
    )
    return log2(max(alphabet_size + (0 if value.isascii() else 100), 10))


def _variation_bits(token: str) -> float:
    """Return the extra bits for capitalisation (1 if common, else 1 per character) and leetspeak (1 per substitution)."""
    is_common_casing = token.isupper() or token[1:] == token[1:].lower()
    case_bits = 0 if token == token.lower() else 1 if is_common_casing else len(token)
    return case_bits + sum(not character.isalpha() for character in token)


def _match_dates(value: str) -> Iterator[Segment]:
    yield from (
        Segment("date", *match.span(1), log2(YEARS))
        for match in YEAR_REGEX.finditer(value)
    )
    yield from (
        Segment("date", *match.span(1), log2(YEARS * 365 * DATE_FORMATS))
        for match in DATE_REGEX.finditer(value)
    )


def _match_key_sequences(
    value: str, positions: dict[str, complex]
) -> Iterator[Segment]:
    """Match runs of adjacent keys, scored by the starting key, the length, and each turn's position and direction."""
    moves = [
        positions[b] - positions[a] if a in positions and b in positions else None
        for a, b in zip(value, value[1:])
    ]
    cumulative_turns = [0, *accumulate(a != b for a, b in zip(moves, moves[1:]))]
    run_start = 0
    for is_walk, run in groupby(moves, NEIGHBOUR_OFFSETS.__contains__):
        steps = len(list(run))
        for start, end in (
            _prefix_and_suffix_spans(run_start, run_start + steps + 1, MIN_WALK)
            if is_walk
            else ()
        ):
            straight_runs = cumulative_turns[end - 2] - cumulative_turns[start] + 1
            yield Segment(
                "walk",
                start,
                end,
                log2(len(positions))
                + straight_runs * log2(len(NEIGHBOUR_OFFSETS) * (end - start)),
            )
        run_start += steps


def _prefix_and_suffix_spans(
    start: int, end: int, min_length: int
) -> Iterator[tuple[int, int]]:
    """Yield a span with its prefixes and suffixes, since characters at either end may belong to an adjacent match."""
    yield from ((start, split) for split in range(start + min_length, end + 1))
    yield from ((split, end) for split in range(start + 1, end - min_length + 1))
