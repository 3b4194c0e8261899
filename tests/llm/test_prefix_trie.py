"""Test the prefix trie against a dict-based reference implementation. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from duecast.llm import list_digests, prefix_trie
from duecast.llm.queries import conversation_prefixes, build_prefix_report
from duecast.operators.joins import Lookup
from duecast.sources.schemas import create_small_dataframe
from tests.llm.corpora import assert_rows_equal, generate_text, sha256

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EMPTY_CONVERSATION_IDS = [5000, -3]


def build_conversation_paths(
    rows: list[tuple], empty_conv_ids: list[int] = ()
) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in empty_conv_ids})
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
        if conv_id is not None
    }


def build_reference_trie(paths: dict[int, tuple]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        leaf_counts[node] += not child_counts[node]
        if node:
            saved_tokens[node] += (len(ids_by_prefix[node]) - 1) * len(
                node[-1][1].encode().split()
            )
            child_counts[node[:-1]] += 1
            leaf_counts[node[:-1]] += leaf_counts[node]
            saved_tokens[node[:-1]] += saved_tokens[node]

    def build_node_row(node: tuple, ids: list[int]) -> tuple:
        endings_digest = sha256(
            ",".join(str(conv_id) for conv_id in ids if paths[conv_id] == node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        return (
            ids[0],
            len(node),
            parent_id,
            len(ids),
            child_counts[node],
            leaf_counts[node],
            saved_tokens[node],
            endings_digest,
        )

    return [build_node_row(node, ids) for node, ids in ids_by_prefix.items()]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return shuffled turns covering branches at any depth, a heavily duplicated conversation, a long one, and edge cases."""
    rng, paths = random.Random(4), [[]]
    turns = [
        ("user", "hi there"),
        ("assistant", "hi there"),
        ("user", "go  on\n"),
        ("", "a:b"),
        ("a", "b"),
    ]
    for _ in range(150):
        base_path = rng.choice(paths)
        paths.append(
            base_path[: rng.randint(0, len(base_path))]
            + rng.choices(turns, k=rng.randint(0, 6))
        )
    long_path = rng.choices(turns, k=150)
    paths += [paths[9]] * 80 + [long_path, long_path[:77], long_path[:120] + turns]
    ids = rng.sample(range(-50, 1000, 2), len(paths))
    regular_rows = [
        (conv_id, 3 * index, *turn)
        for conv_id, path in zip(ids, paths)
        for index, turn in enumerate(path)
    ]
    edge_case_rows = [
        *[
            (2001, None, "user", None),
            (2001, -1, None, "x"),
            (2003, None, "user", ""),
            (2003, 7, "", "x"),
        ],
        *[(2005, 0, "user", text) for text in ("é", "b", "b", "a")],
        *[
            (2007, index, "user", text)
            for index, text in enumerate(("a", "b", "b", "é"))
        ],
        *[
            (2009, None, "z", "tied"),
            (2009, None, "a", "tied"),
            (None, 0, "user", "lost"),
        ],
        *[
            (conv_id, 0, "user", generate_text(1, 50_000))
            for conv_id in (2011, 2**63 - 1)
        ],
    ]
    return rng.sample(regular_rows + edge_case_rows, len(regular_rows + edge_case_rows))


def table(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["node", "depth", "digest", "rank", "place", "_slice"], lit("other")
    )
    return (
        create_small_dataframe(spark, rows, TURN_SCHEMA)
        .withColumns(conflicting_columns)
        .repartition(3)
    )


def test_report_matches_reference_trie(spark, rows):
    conv_ids_df = create_small_dataframe(
        spark,
        [(conv_id,) for conv_id in [*EMPTY_CONVERSATION_IDS, 2001, None]],
        "conv_id bigint",
    )
    assert_rows_equal(
        build_prefix_report(table(spark, rows), conv_ids_df),
        build_reference_trie(build_conversation_paths(rows, EMPTY_CONVERSATION_IDS)),
    )


@pytest.mark.parametrize("block_turns", [1, 7])
def test_matches_reference_with_small_blocks_slices_and_shuffle_joins(
    at_scale, rows, monkeypatch, block_turns
):
    original_of = Lookup.of
    monkeypatch.setattr(Lookup, "of", lambda df: original_of(df, limit=0))
    monkeypatch.setattr(prefix_trie, "SLICE_ROWS", 5)
    monkeypatch.setattr(prefix_trie, "HOT_COPIES", 10)
    nodes_df = prefix_trie.build_prefix_trie(
        table(at_scale, rows), block_turns=block_turns
    ).nodes
    stats_df = nodes_df.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    assert_rows_equal(
        stats_df,
        [node[:-1] for node in build_reference_trie(build_conversation_paths(rows))],
    )


def test_conversations_round_trip_through_trie(spark, rows):
    trie = prefix_trie.build_prefix_trie(table(spark, rows))
    nodes = {node.node: node for node in trie.with_texts(table(spark, rows)).collect()}

    def get_path(node) -> tuple:
        return (
            (*get_path(nodes[node.parent]), (node.role, node.text))
            if node.parent
            else ()
        )

    assert {
        conv_id: get_path(nodes[node]) for conv_id, node in trie.endings.collect()
    } == build_conversation_paths(rows)


def test_empty_input_returns_no_nodes(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/conversations.parquet")
    assert conversation_prefixes(spark, str(tmp_path)).collect() == []


def test_id_list_spanning_tasks_and_batches_has_single_digest(
    small_batches, monkeypatch
):
    monkeypatch.setattr(list_digests, "IDS_PER_PIECE", 3)
    ids_df = small_batches.range(-20, 400).withColumn(
        "name", least(F.abs("id") % 9, lit(2)).cast("string")
    )
    ids_by_name = {
        str(name): [str(id_) for id_ in range(-20, 400) if min(abs(id_) % 9, 2) == name]
        for name in range(3)
    }
    expected = [(name, sha256(",".join(ids))) for name, ids in ids_by_name.items()]
    assert_rows_equal(
        list_digests.compute_id_list_digests(ids_df, "name", "id"), expected
    )
