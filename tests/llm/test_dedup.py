"""Tests for substring, near and exact deduplication against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, when

from duecast.llm import queries, substring_dedup
from duecast.llm.components import connected_components
from duecast.llm.count_min import CountMinSketch
from duecast.llm.cuckoo import CuckooFilter
from duecast.llm.exact_dedup import DigestIndex, find_exact_duplicates
from duecast.llm.rows import ROW_KEY
from duecast.llm.simhash import find_near_duplicates, cluster_fingerprints
from duecast.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    frame,
    make_edge_case_documents,
    generate_text,
    sha256,
    write_corpus,
)

SHARED_PASSAGE = generate_text(77, 55)
DUPLICATE_DOCUMENTS = [
    *[(doc_id, generate_text(doc_id % 9, 200)) for doc_id in range(30)],
    *[
        (
            doc_id,
            f"{generate_text(doc_id, 15)} {SHARED_PASSAGE}\n{generate_text(-doc_id, 5)}",
        )
        for doc_id in range(30, 40)
    ],
    *[
        (doc_id, generate_text(3, 200) + " more" * (doc_id - 39))
        for doc_id in range(40, 50)
    ],
    (50, generate_text(4, 200).replace(" ", " \t")),
    (51, generate_text(5, 200).upper()),
    *[
        (52 + size, f"start{size} " + " ".join(SHARED_PASSAGE.split()[:size]))
        for size in (19, 20, 21)
    ],
]


def test_substring_dedup_matches_brute_force(spark, tmp_path):
    documents = [*DUPLICATE_DOCUMENTS, *make_edge_case_documents()]
    expected = [
        (*row, sha256(text))
        for *row, text in brute_force.substring_dedup(documents, 20)
    ]
    assert_rows_equal(
        queries.substring_dedup(spark, write_corpus(tmp_path, documents)), expected
    )


@pytest.mark.parametrize("window, counters_per_key", [(1, 4), (3, 0.01)])
def test_small_blocks_and_saturated_sketch_do_not_change_result(
    at_scale, tmp_path, window, counters_per_key
):
    documents_df = queries.read_table(
        at_scale, write_corpus(tmp_path, DUPLICATE_DOCUMENTS)
    )
    result_df = remove_repeated_passages(
        documents_df, window, block_bytes=1_000, counters_per_key=counters_per_key
    )
    assert_rows_equal(
        result_df, brute_force.substring_dedup(DUPLICATE_DOCUMENTS, window)
    )
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1 and "ENSURE_REQUIREMENTS" not in final_plan


def test_hub_routing_does_not_change_result(at_scale, tmp_path, monkeypatch):
    monkeypatch.setattr(substring_dedup, "FAN_OUT", 3)
    documents_df = queries.read_table(
        at_scale, write_corpus(tmp_path, DUPLICATE_DOCUMENTS)
    )
    result_df = remove_repeated_passages(documents_df, 3, block_bytes=1_000)
    assert_rows_equal(result_df, brute_force.substring_dedup(DUPLICATE_DOCUMENTS, 3))
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1 and "hub" in final_plan


def test_block_fan_out_is_bounded_for_any_corpus_size():
    block_table = pa.table(
        {
            "block": [0] * 50,
            "doc_id": range(50),
            "text": [generate_text(seed, 2_000) for seed in range(50)],
        }
    )
    layouts = [
        substring_dedup._ShardLayout.of(size, substring_dedup.BLOCK_BYTES, 200)
        for size in (3e10, 1e12, 1e14)
    ]
    message_counts = [
        len(substring_dedup._DocumentBlock(block_table, 20, layout).sketch())
        for layout in layouts
    ]
    assert (
        2_000 < min(message_counts)
        and max(*message_counts, layouts[-1].per_lane) <= substring_dedup.FAN_OUT
    )


def test_merged_sketches_never_underestimate():
    keys = (
        np.random.default_rng(0).choice(2**32, 30_000, replace=False).astype(np.uint32)
    )
    sketch = CountMinSketch(4 * len(keys))
    counts = np.ones(20_000, np.uint8)
    sketch.merge(keys[:20_000], counts)
    sketch.merge(keys[10_000:], counts)
    estimates = sketch.estimate(keys)
    assert (estimates[10_000:20_000] == 2).all() and estimates.min() == 1
    assert (estimates[:10_000] == 2).mean() < 0.03


def test_duplicate_id_does_not_link_dissimilar_texts(spark):
    documents_df = frame(
        spark,
        [
            (1, generate_text(1, 50)),
            (5, generate_text(1, 50)),
            (5, generate_text(2, 50)),
        ],
    )
    assert_rows_equal(
        find_near_duplicates(documents_df, 3, 2).select("doc_id", "component_id"),
        [(1, 1), (5, 1), (5, 5)],
    )


def test_fingerprints_and_components_match_brute_force(spark, tmp_path):
    documents = [*DUPLICATE_DOCUMENTS, *make_edge_case_documents()]
    fingerprints = [
        (doc_id, brute_force.fingerprint(text)) for doc_id, text in documents
    ]
    component_ids = brute_force.components(fingerprints, 2)
    assert len(set(component_ids.values())) < len(component_ids)
    result_df = queries.simhash_near_dedup(spark, write_corpus(tmp_path, documents))
    assert_rows_equal(
        result_df,
        [
            (doc_id, f"{fingerprint:016x}", component_ids.get(fingerprint))
            for doc_id, fingerprint in fingerprints
        ],
    )


@pytest.mark.parametrize("max_distance, bucket_rows", [(0, 512), (2, 40), (3, 512)])
def test_skewed_buckets_do_not_drop_edges(spark, max_distance, bucket_rows):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(500)
    ]
    fingerprints = [rng.choice(centres) ^ mask for mask in flip_masks]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {"doc_id": range(len(fingerprints)), "fingerprint": signed_fingerprints}
        )
    )
    component_ids = brute_force.components(list(enumerate(fingerprints)), max_distance)
    result_df = cluster_fingerprints(fingerprints_df, max_distance, bucket_rows).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, component_ids[fingerprint])
            for doc_id, fingerprint in enumerate(fingerprints)
        ],
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(small_batches):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(199, leaf) for leaf in range(100, 199)],
        (300, 300),
        (301, None),
    ]
    expected = [
        *[(node, 0) for node in range(1, 60)],
        *[(node, 100) for node in range(101, 200)],
    ]
    nodes, parents = zip(*edges)
    edges_df = small_batches.createDataFrame(
        pa.table({"node": nodes, "parent": parents})
    )
    assert_rows_equal(connected_components(edges_df), expected)


def test_exact_dedup_matches_brute_force(spark, tmp_path):
    documents = [
        *DUPLICATE_DOCUMENTS,
        *make_edge_case_documents(),
        (None, generate_text(2, 200)),
        (None, generate_text(6, 200) + "  "),
        (60, "o n e"),
    ]
    assert_rows_equal(
        queries.exact_dedup(spark, write_corpus(tmp_path, documents)),
        brute_force.group_exact_duplicates(documents),
    )


def test_exact_dedup_handles_skewed_duplicate_group(at_scale):
    text = when(col("id") % 3 == 1, "the same").otherwise(col("id").cast("string"))
    result_df = find_exact_duplicates(
        at_scale.range(60_000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    summary_df = result_df.groupBy("group_size", "kept", col("keep_id") == 1).count()
    assert_rows_equal(
        summary_df,
        [
            (1, True, False, 40_000),
            (20_000, True, True, 1),
            (20_000, False, True, 19_999),
        ],
    )


def test_digest_index_handles_inserts_and_deletes_with_hash_collisions(spark, tmp_path):
    old_documents = [(doc_id, f"text {doc_id % 150}") for doc_id in range(200)]
    new_documents = [(doc_id, f"text {doc_id % 170}") for doc_id in range(200, 400)]
    DigestIndex.create(spark, 400, digest_bits=8).insert(
        frame(spark, old_documents)
    ).save(str(tmp_path))
    index = DigestIndex.load(spark, str(tmp_path)).delete(
        spark.range(-5, 170).toDF("doc_id")
    )
    remaining_digests = index.contents.select("digest").distinct().collect()
    assert_rows_equal(
        index.shards.select(explode("keys")), map(tuple, remaining_digests)
    )
    assert_rows_equal(
        index.insert(frame(spark, new_documents)).groups().drop(ROW_KEY),
        brute_force.group_exact_duplicates(old_documents[170:] + new_documents),
    )


def test_cuckoo_filter_resizes_and_deletes_without_false_negatives():
    digests = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 30_000).tolist()
    retained = digests[:10_000]
    deleted = digests[10_000:20_000]
    never_inserted = digests[20_000:]
    cuckoo_filter = CuckooFilter.of(retained + deleted, buckets=1)
    assert cuckoo_filter.buckets == 8_192
    for digest in deleted:
        cuckoo_filter.delete(digest)
    restored_filter = CuckooFilter(bytes(cuckoo_filter))
    assert all(digest in restored_filter for digest in retained)
    assert sum(digest in restored_filter for digest in deleted + never_inserted) < 10
