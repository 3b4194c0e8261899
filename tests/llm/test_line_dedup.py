"""Test line deduplication against a pure-Python reference implementation. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from duecast.llm.line_dedup import remove_common_lines
from duecast.operators.joins import Lookup
from tests.llm.corpora import Document, frame, make_edge_case_documents, generate_text

BOILERPLATE = [
    "Back to top",
    " back TO top\t\r",
    "Été",
    "été",
    "\x0b\x0c",
    "",
    "\xa0menu",
    "menu",
    "ok",
]


def reference_line_dedup(
    documents: list[Document], min_documents: int, min_characters: int
) -> Counter:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_counts = Counter(
        key
        for _, text in set(documents)
        for key in set(map(normalize, (text or "").split("\n")))
    )
    common_lines = {
        key
        for key, count in doc_counts.items()
        if count >= min_documents and len(key) >= min_characters
    }
    results = Counter()
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        dropped = tuple(
            position
            for position, line in enumerate(lines)
            if normalize(line) in common_lines
        )
        cleaned_text = "\n".join(
            line for line in lines if normalize(line) not in common_lines
        )
        results[doc_id, cleaned_text, len(lines), len(dropped), dropped] += 1
    return results


def run_line_dedup(spark, documents: list[Document], *limits: int) -> Counter:
    rows = remove_common_lines(
        frame(spark, documents).repartition(3), *limits
    ).collect()
    return Counter((*row[:-1], tuple(row.dropped)) for row in rows)


@pytest.fixture(scope="module")
def documents() -> list[Document]:
    rng = random.Random(3)
    lines = [*BOILERPLATE, *[generate_text(seed, 4) for seed in range(40)]]
    pages = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 9))))
        for doc_id in range(90)
    ]
    long_text = "\n".join(
        rng.choice(["MENU", f"entry {number}"]) for number in range(60_000)
    )
    return [
        *pages,
        (100, long_text),
        (101, "\n\n"),
        (None, "menu\nalone"),
        (0, "menu\nalone"),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize("limits", [(10, 1), (2, 3), (1, 0)])
def test_removes_common_lines_from_every_document(spark, documents, limits):
    assert run_line_dedup(spark, documents, *limits) == reference_line_dedup(
        documents, *limits
    )


def test_matches_reference_without_broadcast_joins(at_scale, documents, monkeypatch):
    original_of = Lookup.of
    monkeypatch.setattr(Lookup, "of", lambda df: original_of(df, limit=0))
    assert run_line_dedup(at_scale, documents, 10, 1) == reference_line_dedup(
        documents, 10, 1
    )


def test_line_frequency_counts_distinct_documents(spark):
    documents = [(1, "a\nA \nb"), (1, "a\nA \nb"), (2, "b\nc"), (3, " B")]
    expected = {
        (1, "a\nA ", 3, 1, (2,)): 2,
        (2, "c", 2, 1, (0,)): 1,
        (3, "", 1, 1, (0,)): 1,
    }
    assert run_line_dedup(spark, documents, 2) == expected


def test_empty_input_returns_expected_columns(spark):
    result = remove_common_lines(frame(spark, []))
    assert (
        result.columns == ["doc_id", "text", "n_lines", "n_dropped", "dropped"]
        and result.isEmpty()
    )
