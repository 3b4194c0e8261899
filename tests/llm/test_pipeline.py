"""End-to-end tests for the corpus pipeline, and schema checks for queries on empty tables."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import create_map, least, lit

import corpus_pipeline
from duecast.llm import queries
from duecast.llm.packing import pack_best_fit
from duecast.llm.rows import drop_rows, row_key
from duecast.operators.joins import Lookup
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_rows_equal,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.llm.test_classifiers import make_labeled_corpus

PACKED_SCHEMA = "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
SCORED_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    queries.best_fit_packing: PACKED_SCHEMA,
    queries.substring_dedup: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.benchmark_decontamination: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.simhash_near_dedup: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.secret_scan: (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string,weakest_bits:double"
    ),
    queries.quality_scores: SCORED_SCHEMA,
    queries.exact_dedup: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.toxicity_scores: f"{SCORED_SCHEMA},threshold:double,rejected:boolean",
    queries.personal_data: (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string"
    ),
    queries.line_dedup: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    corpus_pipeline.run: f"{PACKED_SCHEMA},ids:binary",
}


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.mark.parametrize(
    "columns",
    [
        pytest.param(schema, id=plan.__name__, marks=pytest.mark.runs(plan=plan))
        for plan, schema in EXPECTED_SCHEMAS.items()
    ],
)
def test_empty_input_returns_empty_result_with_expected_schema(run, columns):
    assert run.frame.schema.simpleString() == f"struct<{columns}>" and not run.rows


def test_stages_filter_expected_documents_and_interrupted_run_resumes(
    spark, tmp_path, monkeypatch, library_ids
):
    labeled_docs, labels = make_labeled_corpus()
    long_text = generate_text(700, 3_000)
    benchmark = [(1, generate_text(800, 30))]
    texts = [
        long_text,
        f"{long_text} ka",
        f" {labeled_docs[1][1]}",
        f"{generate_text(703, 50)} {generate_text(800, 30)}",
    ]
    injected_docs = list(enumerate(texts, start=700))
    documents = [*labeled_docs, *injected_docs, *make_edge_case_documents()]
    corpus_dir = write_corpus(tmp_path, documents, benchmark, labels)

    non_toxic = [row for row in documents if row[0] not in range(0, 400, 6)]
    exact_deduped = [
        row
        for row, group in zip(non_toxic, brute_force.group_exact_duplicates(non_toxic))
        if group[3]
    ]
    near_deduped = [row for row in exact_deduped if row[0] != 701]
    decontaminated = [row for row in near_deduped if row[0] != 703]
    assert len(non_toxic) - len(exact_deduped) == 5

    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    output_dir = f"{tmp_path}/out"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*[(name, interrupt) for name, _ in stages[:2]], *stages[2:]],
    )
    packed_df = corpus_pipeline.run(spark, corpus_dir, output_dir)
    for (name, _), expected in zip(
        stages, [non_toxic, exact_deduped, near_deduped, decontaminated]
    ):
        assert_rows_equal(
            spark.read.parquet(f"{output_dir}/{name}/*").drop("lang"),
            [(*row, *CONFLICTING_COLUMNS) for row in expected],
        )
    assert_rows_equal(
        packed_df.where("piece = 0").select("doc_id"),
        [row[:1] for row in decontaminated],
    )

    sequences = {
        row.sequence_id: row
        for row in corpus_pipeline.read_sequences(spark, output_dir).collect()
    }
    ids_by_doc = defaultdict(list)
    for piece in packed_df.drop("ids").orderBy("piece").collect():
        _, ids, offsets = sequences[piece.sequence_id]
        assert piece.offset in offsets and len(ids) <= 4 * queries.SEQUENCE_TOKENS
        ids_by_doc[piece.doc_id] += np.frombuffer(
            ids, "<u4", piece.length, 4 * piece.offset
        ).tolist()
    assert all(
        ids_by_doc[doc_id] == [*library_ids(text), 0]
        for doc_id, text in decontaminated
        if doc_id not in (None, 9009)
    )


def test_salted_filter_and_packing_preserve_map_column(spark, monkeypatch):
    original_of = Lookup.of
    monkeypatch.setattr(Lookup, "of", lambda df: original_of(df, limit=0))
    columns = {
        "doc_id": least("id", lit(9)),
        "text": lit("ka"),
        "notes": create_map(lit("from"), "id"),
    }
    documents_df = spark.range(30_000).withColumns(columns)
    filtered_df = drop_rows(
        documents_df, documents_df.where("doc_id > 1").select(row_key())
    )
    packed_df = pack_best_fit(filtered_df.withColumn("length", lit(1)), capacity=2)
    assert sorted(
        (row.notes["from"], row.sequence_id) for row in packed_df.collect()
    ) == [(0, 0), (1, 0)]
