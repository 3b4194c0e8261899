"""Tests for tokenization, cached token counts and sequence packing."""

from __future__ import annotations

import random
import struct
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lower

from duecast.llm import queries, token_counts
from duecast.llm.packing import assemble_sequences, pack_best_fit, tokenize_and_split
from duecast.llm.token_counts import count_tokens
from duecast.llm.tokenizer import Tokenizer, CachedWordEncoder
from tests.llm.brute_force import best_fit_decreasing
from tests.llm.corpora import (
    assert_rows_equal,
    frame,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)

EDGE_CASE_FRAGMENTS = [
    *"ab Z9.'s  \n\t\r\x0b\x1c\x7fé\x85\xa0    　€数🙂",
    "'ll",
    "<|endoftext|>",
    " the",
]


def assert_valid_packing(rows, capacity):
    """Assert that sequences are numbered consecutively from 0 with no gaps or overflow, and return their count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in map(sorted, sequences.values()):
        ends = [offset + length for offset, length in pieces]
        assert [offset for offset, _ in pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return len(sequences)


def test_cached_word_encoder_matches_full_text_encoding(vocabularies, library_ids):
    encoder = CachedWordEncoder(
        tokenizers.Tokenizer.from_file(str(vocabularies / queries.VOCABULARY)),
        max_bytes=2_000,
    )
    rng = random.Random(0)
    for _ in range(60):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(rng.randrange(200))
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
            map(library_ids, texts)
        )


def test_other_vocabularies_match_library_encoding(vocabularies):
    texts = ["Hello  world <s> <|endoftext|>", "", None, "数据 🙂"]
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(vocabularies / "piece_bpe_32k.model")
    )
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        str(vocabularies / "word_bpe_49k.json")
    )
    assert Tokenizer.named("piece_bpe_32k.model").encode(
        pa.array(texts)
    ).to_pylist() == [sp_tokenizer.encode(text or "") for text in texts]
    assert Tokenizer.named("word_bpe_49k.json").encode(pa.array(texts)).to_pylist() == [
        hf_tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_token_counts_match_library(spark, tmp_path, library_ids):
    documents = [
        (1, "a" + " a" * 1023),
        (2, "a" + " a" * 1024),
        *make_edge_case_documents(),
    ]
    expected_counts = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in documents
    ]
    result = queries.token_counts(spark, write_corpus(tmp_path, documents))
    assert_rows_equal(result, [(*row, row[2] > 1024) for row in expected_counts])


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_encodes_only_distinct_cache_misses(
    at_scale, tmp_path, monkeypatch, library_ids, broadcast_bytes
):
    monkeypatch.setattr(token_counts, "MISSES_BROADCAST_BYTES", broadcast_bytes)
    tokenizer = Tokenizer.named(queries.VOCABULARY)
    first_batch = [(1, "old text"), (2, "old text"), (3, None), (4, "")]

    def count_cache_entries() -> int:
        return at_scale.read.parquet(f"{tmp_path}/*/*").count()

    count_tokens(frame(at_scale, first_batch), tokenizer, str(tmp_path))
    assert count_cache_entries() == 2
    second_batch = [*first_batch, (5, "a new text")]
    result = count_tokens(frame(at_scale, second_batch), tokenizer, str(tmp_path))
    assert count_cache_entries() == 3
    assert_rows_equal(
        result.drop("n_bytes"),
        [(doc_id, len(library_ids(text))) for doc_id, text in second_batch],
    )


def test_cache_is_keyed_by_tokenizer_and_normalized_content(spark, tmp_path):
    documents_df = frame(spark, [(1, "UNBELIEVABLY"), (2, "unbelievably")])
    for name in (queries.VOCABULARY, "word_bpe_49k.json", queries.VOCABULARY):
        tokenizer = Tokenizer.named(name)
        count = len(tokenizer.encode(pa.array(["unbelievably"]))[0])
        assert_rows_equal(
            count_tokens(documents_df, tokenizer, str(tmp_path), lower),
            [(1, 12, count), (2, 12, count)],
        )
    assert spark.read.parquet(f"{tmp_path}/*/*").count() == 2


def test_packing_covers_every_token_once(spark, tmp_path, library_ids):
    boundary_docs = [
        (size, "a" + " a" * (size - 1)) for size in (2046, 2047, 2048, 4095)
    ]
    documents = [*boundary_docs, *make_edge_case_documents()]
    expected = []
    for doc_id, text in documents:
        ids = [*library_ids(text), 0]
        split_points = [0, *reversed(range(len(ids), 0, -2048))]
        for piece, (start, end) in enumerate(zip(split_points, split_points[1:])):
            checksum = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            expected.append((doc_id, piece, start, end - start, checksum))
    packed_df = queries.best_fit_packing(spark, write_corpus(tmp_path, documents))
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert assert_valid_packing(packed_df.collect(), 2048) == best_fit_decreasing(
        [row[3] for row in expected], 2048
    )


@pytest.mark.parametrize(
    "lengths",
    [
        pytest.param(
            [
                min(64, 1 + int(random.Random(n).lognormvariate(2.8, 0.8)))
                for n in range(3000)
            ],
            id="mixed",
        ),
        pytest.param([13] * 2000, id="one length"),
        pytest.param([33] * 50 + [1] * 1600, id="wide gaps and tiny pieces"),
    ],
)
def test_packing_efficiency_is_close_to_sequential_best_fit(at_scale, lengths):
    pieces_df = at_scale.createDataFrame(
        pa.table({"length": lengths, "id": lengths, "offset": lengths, "size": lengths})
    )
    rows = pack_best_fit(pieces_df, 64).collect()
    assert sorted(row.id for row in rows) == sorted(lengths)
    assert assert_valid_packing(rows, 64) <= 1.005 * best_fit_decreasing(lengths, 64)


def test_packing_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_best_fit(spark.createDataFrame(pa.table({"length": [0, 5, 9, None]})), 8)


def test_documents_round_trip_through_packed_sequences(spark, library_ids):
    documents = [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(12)]
    pieces_df = tokenize_and_split(
        frame(spark, documents),
        Tokenizer.named(queries.VOCABULARY),
        capacity=4,
        end_id=50_256,
    )
    packed_df = pack_best_fit(pieces_df, 4)
    sequences = {
        row.sequence_id: memoryview(row.ids).cast("I")
        for row in assemble_sequences(packed_df).collect()
    }
    ids_by_doc = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert ids_by_doc == {
        doc_id: [*library_ids(text), 50_256] for doc_id, text in documents
    }
