"""Test deduplication with duplicate or null IDs, which can heavily skew a corpus and tie on every other column."""

from __future__ import annotations

import pytest

from duecast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from duecast.llm.simhash import drop_near_duplicates
from tests.llm.corpora import assert_rows_equal, frame, generate_text

NUM_COPIES = 3_000


@pytest.mark.parametrize("doc_id", [7, None])
def test_exact_dedup_keeps_one_row_when_id_and_length_tie(spark, doc_id):
    rows = [(doc_id, "a bc"), (doc_id, "ab c"), (doc_id, "ab c"), (doc_id, "abc")]
    [kept_row] = drop_exact_duplicates(frame(spark, rows)).collect()
    assert kept_row.text in ("a bc", "ab c")


def test_exact_dedup_handles_skewed_duplicates_without_window(at_scale):
    result = find_exact_duplicates(
        frame(
            at_scale,
            [(5, "same text"), (None, "same text")] * NUM_COPIES + [(6, "other")],
        )
    )
    assert "Window" not in result._jdf.queryExecution().optimizedPlan().toString()
    assert_rows_equal(
        result.groupBy("doc_id", "keep_id", "group_size", "kept").count(),
        [
            (5, 5, 2 * NUM_COPIES, True, 1),
            (5, 5, 2 * NUM_COPIES, False, NUM_COPIES - 1),
            (None, 5, 2 * NUM_COPIES, False, NUM_COPIES),
            (6, 6, 1, True, 1),
        ],
    )


def test_near_dedup_keeps_one_row_per_fingerprint_for_skewed_id(at_scale):
    first, second, third = (generate_text(seed, 40).lower() for seed in range(3))
    rows = [(1, first), (1, f"{first} "), (None, first), (2, first)] * NUM_COPIES + [
        (1, second),
        (3, third),
    ]
    deduped = drop_near_duplicates(
        frame(at_scale, rows), shingle=3, max_distance=2
    ).collect()
    assert sorted((row.doc_id, row.text.strip()) for row in deduped) == sorted(
        [(1, first), (1, second), (3, third)]
    )
