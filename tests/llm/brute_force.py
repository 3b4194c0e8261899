"""Brute-force, in-memory reference implementations of the corpus operators."""

from __future__ import annotations

import bisect
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import xxhash

from tests.llm.corpora import Document, sha256


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def substring_dedup(documents: Sequence[Document], window: int) -> Iterator[tuple]:
    seen = set()
    for doc_id, text in sorted(
        documents, key=lambda row: (row[0] or 0, (row[1] or "").encode())
    ):
        words, removed = split_on_whitespace(text), set()
        for start in range(0 if doc_id is None else len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def contamination(
    documents: Sequence[Document], benchmark: Sequence[Document], window: int
) -> Iterator[tuple]:
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = split_normalized_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            items_by_ngram[tuple(words[start : start + window])].add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in documents:
        words = split_normalized_words(text)
        hit_positions = set()
        item_ids = set()
        for width in set(map(len, items_by_ngram)):
            for start in range(len(words) - width + 1):
                if matched_ids := items_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    hit_positions.update(range(start, start + width))
                    item_ids |= matched_ids
        yield doc_id, len(words), len(hit_positions), len(item_ids), sha256(
            ",".join(sorted(item_ids))
        ), 20 * len(hit_positions) >= len(words) > 0


def fingerprint(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(
    fingerprints: Sequence[tuple[int | None, int]], max_distance: int
) -> dict[int, int]:
    """Map each fingerprint to the smallest id in its connected component, ignoring rows with a null id."""
    component_ids: dict[int, int] = {}
    rows_with_id = sorted(row for row in fingerprints if row[0] is not None)
    for doc_id, start in rows_with_id:
        frontier = [] if start in component_ids else [start]
        for current in frontier:
            neighbors = {
                other
                for _, other in rows_with_id
                if (current ^ other).bit_count() <= max_distance
            } - set(component_ids)
            component_ids.update(dict.fromkeys(neighbors, doc_id))
            frontier.extend(neighbors)
    return component_ids


def group_exact_duplicates(documents: Sequence[Document]) -> Iterator[tuple]:
    """Yield (doc_id, keep_id, group_size, kept, text_sha256) for each document, in input order."""
    contents = ["".join(split_on_whitespace(text)) for _, text in documents]
    groups = defaultdict(list)
    for index, ((doc_id, text), content) in enumerate(zip(documents, contents)):
        groups[content].append((-len(text or ""), doc_id is None, doc_id or 0, index))
    for index, ((doc_id, _), content) in enumerate(zip(documents, contents)):
        keep_index = min(groups[content])[-1]
        yield doc_id, documents[keep_index][0], len(
            groups[content]
        ), index == keep_index, sha256(content)


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(extract_digits(value)))
        )
        return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    # These two patterns take quadratic time on long non-matching runs, so check for a required character first.
    required_chars = {"email": "@", "ip": "."}
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        if required_chars.get(kind, "") in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def summarize_spans(
    doc_id: int | None, spans: Sequence[tuple], kinds: Sequence[str]
) -> tuple:
    counts = [sum(span[0] == kind for span in spans) for kind in kinds]
    return doc_id, *counts, sha256(",".join(":".join(map(str, span)) for span in spans))
