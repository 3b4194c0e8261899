"""Tests for secret scanning and PII detection. All credentials, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from functools import cache

import pytest
from pyspark.sql.functions import col

from duecast.llm import queries
from duecast.llm.guess_cost import SEGMENT_BITS, GuessCostEstimator, brute_force_bits
from duecast.llm.pii.detection import calibrate_thresholds, find_pii
from duecast.llm.pii.examples import EXAMPLE_COUNT, generate_annotated_examples
from duecast.llm.secret_scan import find_secrets, collect_frequent_words
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    frame,
    make_edge_case_documents,
    write_corpus,
)

SECRET_FRAGMENTS = [
    *[
        "password",
        "PassWd",
        "SECRET",
        "toKen",
        "token",
        "api_key",
        "apikey",
        "AKIA",
        "ABCDEF123456",
        "short",
    ],
    *[
        "0123456789abcdef",
        "0123456789abcde",
        "=",
        "=",
        ":",
        " ",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "🙂",
        ".",
        "_",
    ],
]
PII_FRAGMENTS = [
    *["a", "b.c", "_", "@", "@x.y", "@x-1", ".", ".", "1.2", "255.", "256.", "0007."],
    *["+", "+1 ", "(555)", "010", "-", " "],
    *[
        "4111 1111 1111 1111",
        "4111111111111112",
        "0000000000000",
        "12345",
        "é",
        "🙂",
        "\n",
        "٣",
    ],
]
UNSEEN_PREFIXES = ["", "* said ", "my new one is ", "notes: ", "then * wrote "]
UNSEEN_TEMPLATES = [
    (
        "email",
        UNSEEN_PREFIXES,
        ["* (at) * (dot) de", "*-*[at]*[.]io", "* AT *.co.uk", "* DOT * AT * DOT edu"],
    ),
    (
        "ip",
        UNSEEN_PREFIXES,
        ["~[.]~.~.~", "~.~[.]~[.]~", "2a0#:%%%%:%%%::%%", "fd00:%%%%:%:%%::#"],
    ),
    (
        "card",
        UNSEEN_PREFIXES,
        ["51##.####.####.###!", "4###_####_####_###!", "34##.######.####!"],
    ),
    (
        "phone",
        UNSEEN_PREFIXES,
        [
            "(^##)^##-####",
            "^## ^## ####",
            "0^.##.##.##.##",
            "0^## ^#####",
            "0049 ^# #######",
        ],
    ),
    (
        None,
        UNSEEN_PREFIXES,
        [
            "1#/0^/20##",
            "^#,## ^#,## ^#,##",
            "^.### ^.### ^.###",
            "19## 19## 20##",
            "^####-####",
        ],
    ),
    (
        None,
        UNSEEN_PREFIXES,
        [
            "1 2 3 4 5 6 7 8",
            "^##-^## (20##)",
            "meet at *.Then",
            "^#.######",
            "0:1#:3#",
            "^########",
        ],
    ),
]


def make_fuzz_documents(fragments: list[str]) -> list[tuple[int, str]]:
    rng = random.Random(0)
    return [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(1_500)
    ]


def assert_reports_base_spans(
    report_df, documents, find_base_spans, extra_kinds: set[str]
) -> None:
    spans_by_doc = dict(report_df.select("doc_id", "spans").collect())
    for doc_id, text in documents:
        base_spans = [":".join(map(str, span)) for span in find_base_spans(text)]
        spans = list(filter(None, spans_by_doc[doc_id].split(",")))
        assert [span for span in spans if span in base_spans] == base_spans
        for kind, start, end in (
            span.split(":") for span in spans if span not in base_spans
        ):
            assert kind in extra_kinds and 0 <= int(start) < int(end) <= len(text)


def test_secret_formats_match_brute_force(spark, tmp_path):
    documents = [
        *make_fuzz_documents(SECRET_FRAGMENTS),
        *make_edge_case_documents(),
        (8000, "token=" + "ab12" * 20_000),
    ]
    kinds = ["assign", "access", "hex"]
    expected = [
        brute_force.summarize_spans(doc_id, brute_force.secret_spans(text), kinds)
        for doc_id, text in documents
    ]
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    report_df = queries.secret_scan(spark, write_corpus(tmp_path, documents))
    assert_rows_equal(report_df.drop("spans", "weakest_bits"), expected)
    assert_reports_base_spans(
        report_df, documents[:1_500], brute_force.secret_spans, {"guessable", "strong"}
    )


def test_guess_cost_is_estimated_only_in_credential_context_and_covers_full_value(
    spark, monkeypatch
):
    monkeypatch.setattr("duecast.llm.guess_cost.STRETCH", 100)
    random_hex = random.Random(2).randbytes(500).hex()
    texts = [random_hex, f"token={'0' * 1_000}", f"token={'0' * 1_000}{random_hex}"]
    results = (
        find_secrets(frame(spark, list(enumerate(texts))), dictionary=[])
        .orderBy("doc_id")
        .collect()
    )
    no_context, low_entropy, high_entropy = (row.spans[0] for row in results)
    assert (
        no_context == ("hex", 0, 1_000, None)
        and low_entropy.bits < 200
        and high_entropy.bits > 4_000
    )


def test_redacts_hard_to_guess_values(spark):
    redactions = {
        "🙂 pwd: k#9Lq!2vXz$7, bye": "🙂 pwd: [strong], bye",
        "my password is Zebra1987!": "my password is [guessable]",
        "postgres://app:Xk2~9fQ7_mLp@db/main": "postgres://app:[strong]@db/main",
        "Authorization: Bearer h7Gq2LmZ9xKw4TbV": "Authorization: Bearer [strong]",
        'secret = "q8Zr4kWp9mXv&7hT" end': '[assign]" end',
    }
    non_secrets = [
        *["the password is required", "pwd: xxxxxxxxxxxx", "pwd=qwertyuiop"],
        *["pwd: $DB_PASSWORD", "pwd: <your password>"],
        *[
            "pwd = os.getenv(name)",
            "pwd: your_password_here",
            "das Passwort ist abgelaufen, abgelaufen",
        ],
    ]
    expected = {**redactions, **dict(zip(non_secrets, non_secrets))}
    result = find_secrets(frame(spark, list(enumerate(expected))))
    assert_rows_equal(result.select("doc_id", "redacted"), enumerate(expected.values()))


def test_frequent_words_include_all_or_none_of_tied_words(spark):
    documents_df = frame(
        spark, [(1, "The the THE, of of; in in x x x r2 r2 r2 once"), (2, None)]
    )
    assert [collect_frequent_words(documents_df, count) for count in (2, 3)] == [
        ["the"],
        ["the", "in", "of"],
    ]


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("", []),
        ("P@ssw0rd1987-03-14", ["word", "date"]),
        ("zxcvbnm,k7k7k7k7", ["walk", "repeat"]),
        ("dragonQ8#z", ["word", "brute force"]),
    ],
)
def test_recognizes_each_pattern(value, patterns):
    assert [
        segment.pattern for segment in GuessCostEstimator().cheapest(value)
    ] == patterns


def test_segmentation_has_minimum_cost():
    estimator = GuessCostEstimator(["tree", "street", "tre"])
    rng = random.Random(1)
    for _ in range(200):
        value = "".join(
            rng.choices(
                [
                    "tree",
                    "s",
                    "t",
                    "pass",
                    "1999",
                    "0112",
                    "asdf",
                    "aaa",
                    "Q",
                    "#",
                    "7",
                ],
                k=5,
            )
        )
        matches, bits_per_char = list(estimator.matches(value)), brute_force_bits(value)

        @cache
        def min_bits(end: int) -> float:
            costs = [
                min_bits(start) + (end - start) * bits_per_char for start in range(end)
            ]
            costs += [
                min_bits(match.start) + match.bits
                for match in matches
                if match.end == end
            ]
            return min(costs) + SEGMENT_BITS if end else 0.0

        assert estimator.bits(value) == pytest.approx(min_bits(len(value)))


def test_pii_rules_match_brute_force(spark, tmp_path):
    long_texts = [
        "7" * 100_000,
        "1 " * 50_000,
        "a@b" + ".c" * 20_000,
        "+1" + " " * 50_000,
        "ab@c.de 10.0.0.1, " * 3_000,
    ]
    documents = [
        *make_fuzz_documents(PII_FRAGMENTS),
        *make_edge_case_documents(),
        *enumerate(long_texts, start=8000),
    ]
    kinds = ["email", "ip", "card", "phone"]
    expected = [
        brute_force.summarize_spans(doc_id, brute_force.personal_spans(text), kinds)
        for doc_id, text in documents
    ]
    assert all(any(row[column] for row in expected) for column in (1, 2, 3, 4))
    report_df = queries.personal_data(spark, write_corpus(tmp_path, documents))
    assert_rows_equal(report_df.drop("spans"), expected)
    assert_reports_base_spans(
        report_df, documents[:1_500], brute_force.personal_spans, set(kinds)
    )


def test_pii_classifier_detects_extra_formats_and_ignores_hard_negatives(spark):
    redactions = {
        "🙂 ring (212) 555-0142 today": "🙂 ring [phone] today",
        "write kim [at] example [dot] org!": "write [email]!",
        "+1 (269) 555-0196 4111111111111111 paid": "[phone] [card] paid",
        "blocked 203[.]0[.]113[.]9 and 2001:db8:85a3::7334": "blocked [ip] and [ip]",
        "kim@example.org": "[email]",
        "ask jane dot doe at example dot com": "ask [email]",
    }
    non_pii = ["due 2031-05-17 at 10:45:30", "pi is 3.14159265", "1914-1918"]
    non_pii += ["order 482-113-9920", "look at example.com"]
    non_pii += ["values 0.125 0.250 0.500", "a price of 0.0012345678 each"]
    expected = {**redactions, **dict(zip(non_pii, non_pii))}
    holdout_df = generate_annotated_examples(spark, EXAMPLE_COUNT + 1_000).where(
        col("doc_id") >= EXAMPLE_COUNT
    )
    documents_df = (
        frame(spark, list(enumerate(expected)))
        .select("doc_id", "text")
        .union(holdout_df.drop("spans"))
    )
    results = {row.doc_id: row for row in find_pii(documents_df).collect()}

    assert [results[doc_id].redacted for doc_id in range(len(expected))] == list(
        expected.values()
    )
    true_spans = {
        (row.doc_id, *span) for row in holdout_df.collect() for span in row.spans
    }
    spans = {
        (i, *span[:3]): span.certain
        for i, row in results.items()
        for span in row.spans
        if i >= EXAMPLE_COUNT
    }
    model_spans = {span for span, certain in spans.items() if not certain}
    assert (
        len(true_spans & set(spans)) >= 0.95 * len(true_spans)
        and len(model_spans & true_spans) >= 0.95 * len(model_spans) > 200
    )


def test_pii_classifier_generalizes_to_unseen_formats_and_prefixes(
    spark, record_property
):
    examples = generate_annotated_examples(spark, 1_200, UNSEEN_TEMPLATES).collect()
    true_spans = {(row.doc_id, *span) for row in examples for span in row.spans}
    results = find_pii(frame(spark, [row[:2] for row in examples])).collect()
    spans = {(row.doc_id, *span[:3]) for row in results for span in row.spans}
    for kind in ("email", "ip", "card", "phone"):
        predicted, expected = (
            {span for span in span_set if span[1] == kind}
            for span_set in (spans, true_spans)
        )
        record_property(
            kind,
            f"{len(predicted & expected)} right of {len(predicted)} found and {len(expected)} planted",
        )
    assert len(spans & true_spans) >= 0.8 * max(len(spans), len(true_spans))


def test_thresholds_reach_target_precision(spark):
    rows = [("ip", 0.955, True)] * 9 + [("ip", 0.905, False), ("ip", 0.705, False)]
    rows += [("card", 0.9, False), ("email", 0.6, True)]
    scored_df = spark.createDataFrame(rows, "kind string, score double, label boolean")
    assert calibrate_thresholds(scored_df, precision=0.9) == {"ip": 0.71, "email": 0.5}
