"""Tests for the quality and toxicity classifiers, evaluated on held-out labels."""

from __future__ import annotations

import random
import re
import unicodedata
import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import avg, col, lit

from duecast.llm import queries, text_cnn
from duecast.llm.arrays import GOLDEN_RATIO_64, mix64
from duecast.llm.labelled import SampleBounds, aggregate_labels, collect_labelled_sample
from duecast.llm.subword_model import (
    END_OF_TEXT,
    FIRST_HASHED,
    SAME_WORD_AGAIN,
    SubwordModel,
    SubwordSettings,
)
from duecast.llm.text_cnn import CnnSettings, TextCnn
from duecast.llm.toxicity import calibrate_thresholds
from tests.llm.corpora import (
    assert_rows_equal,
    frame,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)

# Made-up words that stand in for insults.
INSULTS = ["grobnik", "Flarp", "SNIVET"]


def make_labeled_corpus() -> tuple[list, list]:
    """Return documents (every seventh low quality, every sixth toxic) and their labels, plus edge-case labels."""
    documents = []
    labels = [(None, 1, 1), (9001, None, None), (123_456, 0, 1), (1, 1, 0)]
    for doc_id in range(400):
        text = generate_text(doc_id, 30 + doc_id % 50)
        is_low_quality = doc_id % 7 == 0
        is_toxic = doc_id % 6 == 0
        text = (
            f"{text} {INSULTS[doc_id // 6 % 3]}, {generate_text(doc_id + 1000, 9)}"
            if is_toxic
            else text
        )
        documents.append(
            (doc_id, text.replace(" ", " ### ") if is_low_quality else text)
        )
        labels.append((doc_id, int(not is_low_quality), int(is_toxic)))
    return documents, labels


@pytest.mark.parametrize(
    "query, holdout, every, marked",
    [(queries.quality_scores, (2, 4), 7, 0), (queries.toxicity_scores, (0, 5), 6, 1)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, query, holdout, every, marked
):
    def is_held_out(doc_id: int | None) -> bool:
        return (
            doc_id is not None
            and zlib.crc32(str(doc_id).encode()) % holdout[1] == holdout[0]
        )

    documents, labels = make_labeled_corpus()
    # Mislabelled held-out documents with a word unique to them. If their labels leaked, the model would learn to flag it.
    canaries = [
        (doc_id, f"{generate_text(doc_id, 40)} {'bait ka ' * 3}")
        for doc_id in range(1000, 1400)
        if is_held_out(doc_id)
    ]
    labels += [(doc_id, 0, 1) for doc_id, _ in canaries]
    rows = query(
        spark,
        write_corpus(
            tmp_path,
            [*documents, *canaries, *make_edge_case_documents()],
            labels=labels,
        ),
    ).collect()

    assert len(rows) == len(documents) + len(canaries) + len(make_edge_case_documents())
    assert all(
        0 <= row.score <= 1 and row.held_out == is_held_out(row.doc_id) for row in rows
    )
    rows_by_id = {row.doc_id: row for row in rows}
    assert rows_by_id[9001].score == pytest.approx(rows_by_id[9002].score)
    assert {i for i, _ in documents if rows_by_id[i].predicted == marked} == set(
        range(0, 400, every)
    )
    assert sum(
        rows_by_id[doc_id].predicted == marked for doc_id, _ in canaries
    ) < 0.1 * len(canaries)


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_per_class_recall_on_multilingual_corpus(spark, data_root, query, label, least):
    corpus_dir = str(data_root / "sf0.1")
    holdout_df = (
        query(spark, corpus_dir)
        .where("held_out")
        .join(queries.read_table(spark, corpus_dir, "labels"), "doc_id")
    )
    recalls = (
        holdout_df.groupBy(label)
        .agg(avg((col("predicted") == col(label)).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= least for _, recall in recalls)


def test_sample_respects_document_and_byte_limits(spark):
    documents_df = frame(spark, [(doc_id, "x" * 10) for doc_id in range(100)] * 2)
    labels_df = aggregate_labels(
        spark.range(200).select(col("id").alias("doc_id"), lit(1).alias("good")), "good"
    )
    assert (
        len(
            collect_labelled_sample(
                documents_df, labels_df, SampleBounds(documents=30, text_bytes=10_000)
            ).texts
        )
        == 30
    )
    assert (
        len(
            collect_labelled_sample(
                documents_df, labels_df, SampleBounds(documents=30, text_bytes=125)
            ).texts
        )
        == 12
    )


def test_calibrates_threshold_per_language(spark):
    scores = {"shy": (0.1, 0.305), "eager": (0.705, 0.9), "clear": (0.0, 0.99)}
    cases = [
        (lang, score, toxic)
        for lang in scores
        for toxic, score in enumerate(scores[lang])
    ]
    schema = "doc_id int, lang string, score double, toxic int"
    df = spark.createDataFrame(
        [(doc_id, *case) for doc_id, case in enumerate(cases * 5)], schema
    )
    assert_rows_equal(
        calibrate_thresholds(df.drop("toxic"), df),
        [("shy", 0.3), ("eager", 0.71), ("clear", 0.5)],
    )


def test_cnn_learns_phrase_at_any_position(monkeypatch):
    texts = [
        f"{generate_text(n, 4)} {'red fox' if n % 2 else 'fox red'} {generate_text(-n - 1, 4)}"
        for n in range(200)
    ]
    model = TextCnn.fit(pa.array(texts), np.arange(200) % 2 == 1, CnnSettings())
    unseen_texts = pa.array(
        [f"{'unknown ' * 50_000} ka red fox ka", "ka fox red ka", "ka red", "fox ka"]
    )
    batch_scores = model.probabilities(unseen_texts)
    assert batch_scores[0] > 0.9 and batch_scores[1] < 0.1
    monkeypatch.setattr(text_cnn, "POOLED_AT_ONCE", 7)
    assert [
        model.probabilities(unseen_texts[i : i + 1])[0] for i in range(4)
    ] == pytest.approx(batch_scores, abs=1e-5)


def test_toxicity_score_is_invariant_to_typography():
    texts = [text for _, text in make_labeled_corpus()[0]]
    model = TextCnn.fit(pa.array(texts), np.arange(400) % 6 == 0, CnnSettings())
    baseline_scores = model.probabilities(pa.array(texts))
    assert ((baseline_scores > 0.5) == (np.arange(400) % 6 == 0)).all()
    for perturb in (
        lambda text: " ".join(f"“{word}”" for word in text.split()),
        lambda text: text.replace(" ", "\N{NO-BREAK SPACE}"),
        lambda text: text.replace(" ", "—🙂™").replace("r", "r\N{SOFT HYPHEN}"),
        lambda text: unicodedata.normalize("NFD", text).replace(
            "a", "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
        ),
    ):
        np.testing.assert_array_equal(
            model.probabilities(pa.array(map(perturb, texts))), baseline_scores
        )


def test_cnn_learns_insult_in_script_without_spaces():
    # Synthetic text in which the insult's two characters are non-toxic individually and in reverse order.
    rng = random.Random(0)
    characters = [chr(0x4E00 + i) for i in range(300)]
    bigrams = ["龜鼠" if i % 5 == 0 else "鼠龜" for i in range(500)]
    texts = pa.array(
        [
            bigram.join("".join(rng.choices(characters, k=size)) for size in (30, 9))
            for bigram in bigrams
        ]
    )
    is_toxic = np.arange(500) % 5 == 0
    model = TextCnn.fit(texts[:400], is_toxic[:400], CnnSettings())
    assert ((model.probabilities(texts[400:]) > 0.5) == is_toxic[400:]).all()


def test_toxicity_score_matches_reference_forward_pass():
    texts = [text for _, text in make_labeled_corpus()[0][:60]]
    model = TextCnn.fit(
        pa.array(texts), np.arange(60) % 6 == 0, CnnSettings(updates=30)
    )
    embeddings = dict(zip(model.buckets.tolist(), model.embeddings[1:]))
    zero_vector = np.zeros(8)

    def reference_score(text: str) -> float:
        buckets = [
            xxhash.xxh3_64_intdigest(word) % 2**32
            for word in re.findall("[a-z]+", text.lower())
        ]
        word_vectors = [
            *[zero_vector] * 3,
            *[embeddings.get(bucket, zero_vector) for bucket in buckets],
            *[zero_vector] * 3,
        ]
        conv_outputs = [
            model.filters @ np.concatenate(word_vectors[start : start + 3])
            for start in range(len(word_vectors) - 2)
        ]
        pooled = np.maximum(np.max(conv_outputs, axis=0) + model.filter_bias, 0)
        return 1 / (1 + np.exp(-(pooled @ model.output + model.output_bias[0])))

    unseen_texts = ["", "ka", "Ka lo, grobnik! unknown mi", "ti " * 50 + "flarp"]
    assert model.probabilities(pa.array(unseen_texts)) == pytest.approx(
        list(map(reference_score, unseen_texts)), abs=1e-5
    )


def test_quality_score_matches_reference_forward_pass():
    settings = SubwordSettings(min_updates=200)
    texts = [text for _, text in make_labeled_corpus()[0][:60]]
    model = SubwordModel.fit(
        pa.array(texts), (np.arange(60) % 7 > 0).astype(int), 2, settings
    )

    def hash_to_bucket(*values: int) -> int:
        combined = reduce(
            lambda acc, value: (acc * int(GOLDEN_RATIO_64) + value) % 2**64, values
        )
        return (
            int(mix64(np.array([combined], np.uint64))[0])
            % (settings.buckets - FIRST_HASHED)
            + FIRST_HASHED
        )

    def reference_score(text: str) -> float:
        hashes = [xxhash.xxh3_64_intdigest(word) for word in text.split()]
        buckets = [END_OF_TEXT]
        for word, prev_hash, word_hash in zip(text.split(), [0, *hashes], hashes):
            ngrams = [
                f" {word} "[start : start + size]
                for size in (3, 4)
                for start in range(len(word) + 3 - size)
            ]
            buckets += [
                hash_to_bucket(word_hash),
                (
                    SAME_WORD_AGAIN
                    if prev_hash == word_hash
                    else hash_to_bucket(prev_hash, word_hash)
                ),
            ]
            buckets += [hash_to_bucket(*map(ord, ngram)) for ngram in ngrams]
        exp_logits = np.exp(
            model.embeddings[buckets].mean(axis=0) @ model.output + model.bias
        )
        return exp_logits[1] / exp_logits.sum()

    test_texts = ["", "a", "ka ka ### néru Unknown", texts[7]]
    assert model.probabilities(pa.array(test_texts))[:, 1] == pytest.approx(
        list(map(reference_score, test_texts)), abs=1e-4
    )


def test_training_uses_every_text_in_large_sample():
    settings = SubwordSettings(min_updates=100)
    texts = pa.array([f"word{i}" for i in range(300)])
    labels = np.arange(300) % 2
    models = [
        SubwordModel.fit(texts, train_labels, 2, settings)
        for train_labels in (labels, np.r_[labels[:-1], 0])
    ]
    assert not np.array_equal(models[0].embeddings, models[1].embeddings)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = TextCnn(np.arange(20, dtype=np.uint32), CnnSettings())
    model.embeddings = rng.normal(size=model.embeddings.shape)
    model.output = rng.normal(size=model.output.shape)
    model.filters = model.filters.astype(float)
    document = np.array([0, 0, 0, *rng.integers(1, 21, 15), 0, 0, 0])

    def compute_loss() -> float:
        windows = np.lib.stride_tricks.sliding_window_view(document, 3)
        pooled = np.maximum(
            model.embeddings[windows].reshape(len(windows), -1) @ model.filters.T, 0
        ).max(axis=0)
        return np.logaddexp(0, -pooled @ model.output)

    (grad_filters, _, grad_output, _), windows, grad_inputs = model.gradients(
        [document], np.array([True])
    )
    grad_embeddings = np.zeros_like(model.embeddings)
    np.add.at(grad_embeddings, windows, grad_inputs)
    layers = [model.filters, model.output, model.embeddings]
    for layer, gradient in zip(layers, [grad_filters, grad_output, grad_embeddings]):
        loss_before = compute_loss()
        step = 1e-6 * gradient / np.linalg.norm(gradient)
        layer += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_multiclass_subword_model_generalizes_to_unseen_words():
    suffixes = ["ing", "ión", "heit"]
    texts = [
        " ".join(word + suffixes[n % 3] for word in generate_text(n, 8).split())
        for n in range(90)
    ]
    model = SubwordModel.fit(
        pa.array(texts), np.arange(90) % 3, 3, SubwordSettings(min_updates=1_000)
    )
    probabilities = model.probabilities(
        pa.array([f"qq{suffix} www{suffix}" for suffix in suffixes])
    )
    assert probabilities.argmax(axis=1).tolist() == [0, 1, 2] and probabilities.sum(
        axis=1
    ) == pytest.approx(1)
