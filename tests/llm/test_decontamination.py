from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from duecast.llm import queries
from duecast.llm.decontamination import find_contamination, find_longest_matches
from duecast.llm.suffix_array import SEPARATOR, SuffixSearch
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    frame,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)

BENCHMARK_ITEM_WORDS = generate_text(500, 40).split()
BENCHMARK = [
    (2, " ".join(BENCHMARK_ITEM_WORDS)),
    (10, " ".join(BENCHMARK_ITEM_WORDS[5:25]) + " and then some"),
    (10, "A short, item!"),
    (11, "again " * 5_000),
    (12, None),
    (13, "?!"),
    (None, "数据 管道 "),
]
DOCUMENTS = [
    (1, "; ".join(BENCHMARK_ITEM_WORDS).replace("k", "K")),
    (2, " ".join(BENCHMARK_ITEM_WORDS[:12])),
    (3, " ".join(BENCHMARK_ITEM_WORDS[12:24])),
    (4, f"{generate_text(4, 247)} {' '.join(BENCHMARK_ITEM_WORDS[7:20])}"),
    (5, f"{generate_text(4, 248)} {' '.join(BENCHMARK_ITEM_WORDS[7:20])}"),
    (6, "this is a short item: a SHORT item, a short"),
    (7, " ".join(BENCHMARK_ITEM_WORDS[:15] + ["gap"] + BENCHMARK_ITEM_WORDS[20:])),
]


def test_contamination_matches_brute_force(spark, tmp_path):
    documents = [*DOCUMENTS, *make_edge_case_documents()]
    expected = list(brute_force.contamination(documents, BENCHMARK, 13))
    assert [row[0] for row in expected if row[-1]] == [1, 4, 6, 7, 9005, 9007]
    assert_rows_equal(
        queries.benchmark_decontamination(
            spark, write_corpus(tmp_path, documents, BENCHMARK)
        ),
        expected,
    )


@pytest.mark.parametrize("items", [BENCHMARK, []], ids=["too large to send", "empty"])
def test_searches_full_benchmark_of_any_size_in_one_corpus_scan(
    small_batches, monkeypatch, items
):
    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    monkeypatch.setattr("duecast.llm.decontamination.SHARD_BYTES", 60_000)
    documents = [
        *DOCUMENTS,
        DOCUMENTS[0],
        (None, DOCUMENTS[3][1]),
        *make_edge_case_documents(),
    ]
    corpus_df = frame(small_batches, documents)
    rows_scanned = small_batches.sparkContext.accumulator(0)
    benchmark_df = frame(small_batches, items).withColumnRenamed("doc_id", "item_id")
    result_df = find_contamination(
        corpus_df.mapInArrow(count_scanned_rows, corpus_df.schema),
        benchmark_df,
        13,
        20,
        part_bytes=8_000,
    )
    expected = [row[:4] for row in brute_force.contamination(documents, items, 13)]
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", F.size("items")), expected
    )
    assert rows_scanned.value == len(documents)


def test_reports_match_positions(spark):
    documents_df = frame(spark, DOCUMENTS[1:])
    benchmark_df = frame(spark, BENCHMARK[:1]).withColumnRenamed("doc_id", "item_id")
    [row] = (
        find_contamination(documents_df, benchmark_df, 13, 20)
        .where("doc_id = 7")
        .collect()
    )
    assert row.spans == [(0, 15), (16, 36)]
    expected = [
        ("2", 0, 15, 7, 0),
        *[("2", start, 40 - start, 7, start - 4) for start in range(20, 26)],
    ]
    assert_rows_equal(
        find_longest_matches(documents_df, benchmark_df, min_words=15), expected
    )
    assert_rows_equal(
        find_longest_matches(documents_df, benchmark_df, min_words=15, part_bytes=100),
        expected,
    )


def test_suffix_search_matches_linear_scan():
    rng = random.Random(0)
    for _ in range(100):
        train, test = (
            [*rng.choices([SEPARATOR, 0, 0, 0, 1, 1], k=rng.randrange(size)), SEPARATOR]
            for size in (60, 15)
        )
        search = SuffixSearch(np.array(train), np.array(test))
        for start in range(len(test)):
            suffix = test[start : test.index(SEPARATOR, start)]
            lengths = [
                len(os.path.commonprefix([suffix, train[position:]]))
                for position in range(len(train))
            ]
            assert (
                search.lengths[start]
                == max(lengths)
                == lengths[search.suffixes[search.slots[start]]]
            )
            if width := min(max(lengths), 2):
                [first], [count] = search.occurrences(
                    np.array([start]), np.array([width])
                )
                positions = [
                    position
                    for position, length in enumerate(lengths)
                    if length >= width
                ]
                assert sorted(search.suffixes[first : first + count]) == positions
