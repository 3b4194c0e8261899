"""Build a trie of conversation prefixes, with counts of shared turns and the savings from deduplicating them.

Conversations are split into blocks with a fixed number of turns. Each block is keyed by the digest of the entire
prefix ending with it, so a single aggregation merges conversations with a common prefix at every depth. A block
with no differing sibling is a linear chain whose nodes all have the same members. Only blocks with diverging
siblings are exploded and re-aggregated per turn.

Texts are hashed map-side. All groupings use partial aggregation and all running sums are sliced, so neither a heavily
duplicated conversation nor a very long one causes task skew. Texts with equal 128-bit digests are treated as equal.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count_if,
    floor,
    length,
    lit,
    posexplode,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)

from duecast.functions.aggregates import row_count
from duecast.llm.tasks import HOT_COPIES, materialize, text_or_empty
from duecast.operators.joins import Lookup, salted_join
from duecast.operators.running import (
    SLICE_COLUMN,
    with_row_numbers,
    with_running_totals,
    slice_by_range,
)

BLOCK_TURNS = 4
# Number of blocks or nodes per task when computing running sums over one conversation.
SLICE_ROWS = 4_096
WORD = r"[^\x20\x09-\x0D]+"

_BLOCK = ["level", "opens", "closes", "turns", "diverges"]
_NODE = ["node", "parent", "depth", "n_words"]
_LANES = ["high", "low"]
_OWNED = ["leaves", "saved"]


class PrefixTrie(NamedTuple):
    """A trie in which each node is a distinct prefix of turns, and its members are the conversations with that prefix.

    Attributes:
        nodes: One row per node: its ``node`` and ``parent`` digests, ``depth``, its smallest member ``conv_id``,
            ``parent_conv_id``, and the counts ``n_convs``, ``n_children`` and ``n_words`` (of its last turn).
            ``n_leaves`` and ``saved_tokens`` are totals over its subtree, including itself; each node saves
            ``(n_convs - 1) * n_words`` tokens. The root has depth 0, no words and no parent.
        endings: (conv_id, node) rows mapping each conversation to its terminal node.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_texts(self, conversations: DataFrame) -> DataFrame:
        """Return ``nodes`` with the ``role`` and ``text`` of each node's last turn, storing each prefix only once."""
        turns = slice_by_range(_select_turns(conversations), ["conv_id", "turn"])
        turns = with_row_numbers(
            turns, ["conv_id"], ["turn", "role", "text"], "depth"
        ).drop("turn")
        return self.nodes.join(
            turns.withColumn("depth", col("depth") + 1), ["conv_id", "depth"], "left"
        )


def build_prefix_trie(
    conversations: DataFrame,
    members: DataFrame | None = None,
    block_turns: int = BLOCK_TURNS,
) -> PrefixTrie:
    """Build the prefix trie from (conv_id, turn, role, text) rows; other columns are ignored.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Duplicate rows count as separate
    turns. A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. ``members`` may list
    additional conv_ids; those without turns end at the root. With no conversations the trie is empty and has no root.
    """
    if block_turns < 1:
        raise ValueError("block_turns must be positive")
    blocks = materialize(
        _group_into_blocks(_build_paths(conversations, members), block_turns), "blocks"
    )
    siblings = blocks.groupBy("opens").agg(
        (F.min("closes") != F.max("closes")).alias("diverges")
    )
    blocks = (
        Lookup.of(siblings.where("diverges"))
        .attach_to(blocks, ["opens"])
        .fillna({"diverges": False})
    )

    # A node's owner is its smallest conv_id, which also owns all later nodes on its own path. A subtree total is thus
    # the sum of its members' owned totals, minus what its root's owner owns above it. This avoids iterating by depth.
    owner_totals = (
        _with_node_metrics(_aggregate_nodes(blocks, []))
        .groupBy("conv_id")
        .agg(*_sum_columns(_OWNED, "{}_owned"))
    )
    blocks_with_totals = salted_join(
        blocks,
        owner_totals,
        ["conv_id"],
        sized_by=blocks.select("conv_id"),
        hot_rows=HOT_COPIES,
    )
    nodes = materialize(
        _with_node_metrics(
            _aggregate_nodes(blocks_with_totals, [f"{name}_owned" for name in _OWNED])
        ),
        "nodes",
    )

    endings = blocks.where("ends").select(
        "conv_id", _node_digest(size("turns")).alias("node")
    )
    return PrefixTrie(_with_tree_attributes(nodes), endings)


def _select_turns(conversations: DataFrame) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    turns = conversations.select(
        col("conv_id").cast("bigint"), "turn", role, text_or_empty().alias("text")
    )
    return turns.where(col("conv_id").isNotNull())


def _digest(*parts: Column) -> Column:
    return substring(sha2(concat_ws(":", *parts), 256), 1, 32)


def _build_paths(conversations: DataFrame, members: DataFrame | None) -> DataFrame:
    """Return (conv_id, depth, digest, n_words) for each turn, plus an empty root row at depth 0 per conversation."""
    texts = _select_turns(conversations).withColumn(
        "digest", _digest(length("role"), "role", "text")
    )
    n_words = regexp_count("text", lit(WORD)).cast("bigint").alias("n_words")
    turns = materialize(texts.select("conv_id", "turn", "digest", n_words), "turns")

    conv_ids = turns.select("conv_id")
    conv_ids = (
        conv_ids
        if members is None
        else conv_ids.union(members.select(col("conv_id").cast("bigint")).dropna())
    )
    roots = conv_ids.distinct().select(
        "conv_id", lit(0).alias("depth"), lit("").alias("digest"), lit(0)
    )

    order_by = ["turn", "rank"]
    ranked = slice_by_range(_with_tie_ranks(turns, texts), ["conv_id", *order_by])
    numbered = with_row_numbers(ranked, ["conv_id"], order_by, "position")
    return numbered.select(
        "conv_id", (col("position") + 1).alias("depth"), "digest", "n_words"
    ).union(roots)


def _with_tie_ranks(turns: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``rank`` to order distinct turns with the same turn number. Only tied texts are re-read and shuffled."""
    turn_key = struct("conv_id", "turn")
    tie_flags = turns.groupBy(turn_key.alias("place")).agg(
        (F.min("digest") != F.max("digest")).alias("tied")
    )
    tied_keys = Lookup.of(tie_flags.where("tied").select("place"))
    if tied_keys.rows.isEmpty():
        return turns.withColumn("rank", lit(0))
    tied_turns = (
        tied_keys.attach_to(texts.withColumn("place", turn_key), ["place"], "left_semi")
        .drop("conv_id", "turn")
        .distinct()
    )
    order_by = ["role", "text"]
    ranks = with_row_numbers(
        slice_by_range(tied_turns, ["place", *order_by]), ["place"], order_by, "rank"
    ).drop(*order_by)
    return (
        Lookup.of(ranks)
        .attach_to(turns.withColumn("place", turn_key), ["place", "digest"])
        .drop("place")
    )


def _group_into_blocks(paths: DataFrame, block_turns: int) -> DataFrame:
    """Group ``turns`` into one block per conversation and ``level``, with ``ends`` marking the last block.

    ``opens`` and ``closes`` are the prefix digests before and after the block. They derive from running sums of block
    digests, each of which includes its level. Unlike a hash chain, running sums can be computed in parallel slices.
    """
    turns = sort_array(collect_list(struct("depth", "digest", "n_words"))).alias(
        "turns"
    )
    blocks = paths.groupBy(
        "conv_id", floor(col("depth") / block_turns).alias("level")
    ).agg(turns)
    digest = _digest(col("level").cast("string"), col("turns.digest"))
    digest_halves = [
        conv(substring(digest, start, 16), 16, 10).cast("decimal(20,0)")
        for start in (1, 17)
    ]
    sliced = blocks.withColumns(
        {
            **dict(zip(_LANES, digest_halves)),
            "blocks": lit(1),
            SLICE_COLUMN: _slice_index("level"),
        }
    )
    return with_running_totals(
        sliced, ["conv_id"], ["level"], [*_LANES, "blocks"]
    ).select(
        "conv_id",
        "level",
        "turns",
        _digest(*[col(f"{lane}_running") - col(lane) for lane in _LANES]).alias(
            "opens"
        ),
        _digest(*[col(f"{lane}_running") for lane in _LANES]).alias("closes"),
        (size("turns") == block_turns).alias("is_full"),
        (col("blocks_running") == col("blocks_total")).alias("ends"),
    )


def _node_digest(n_turns: Column) -> Column:
    """Return the node digest after ``n_turns`` turns of a block. A full block's last node is the next one's ``opens``."""
    partial_digest = _digest(col("opens"), F.slice("turns.digest", 1, n_turns))
    is_last = col("is_full") & (n_turns == size("turns"))
    return (
        when(n_turns == 0, col("opens"))
        .when(is_last, col("closes"))
        .otherwise(partial_digest)
    )


def _aggregate_nodes(blocks: DataFrame, summed: list[str]) -> DataFrame:
    """Aggregate each node's members into the minimum ``conv_id``, ``n_convs``, ``n_ends`` and sums of ``summed``."""
    min_conv_id = F.min("conv_id").alias("conv_id")
    counts = [row_count().alias("n_convs"), count_if("ends").alias("n_ends")]
    branches = blocks.groupBy(*_BLOCK, "is_full").agg(
        min_conv_id, *counts, *_sum_columns(summed)
    )

    def explode_turns(df: DataFrame) -> DataFrame:
        turns = df.select("*", posexplode("turns").alias("at", "turn"))
        turn_index = col("at")
        return turns.select(
            _node_digest(turn_index + 1).alias("node"),
            when(col("turn.depth") > 0, _node_digest(turn_index)).alias("parent"),
            "turn.depth",
            "turn.n_words",
            "conv_id",
            "n_convs",
            when(turn_index + 1 == size("turns"), col("n_ends"))
            .otherwise(0)
            .alias("n_ends"),
            *summed,
        )

    diverging_nodes = (
        explode_turns(branches.where("diverges"))
        .groupBy(_NODE)
        .agg(min_conv_id, *_sum_columns(["n_convs", "n_ends", *summed]))
    )
    return explode_turns(branches.where(~col("diverges"))).unionByName(diverging_nodes)


def _with_node_metrics(nodes: DataFrame) -> DataFrame:
    is_leaf = col("n_ends") == col("n_convs")
    return nodes.withColumns(
        {
            "leaves": is_leaf.cast("bigint"),
            "saved": (col("n_convs") - 1) * col("n_words"),
        }
    )


def _with_tree_attributes(nodes: DataFrame) -> DataFrame:
    """Add each node's ``parent_conv_id``, child count and subtree totals."""
    child_counts = (
        nodes.dropna(subset="parent")
        .groupBy(col("parent").alias("node"))
        .agg(row_count().alias("n_children"))
    )
    # Single-member parents need no lookup, because all their descendants have the same owner.
    parent_owners = nodes.where(col("n_convs") > 1).select(
        col("node").alias("parent"), col("conv_id").alias("owner")
    )
    running_totals = with_running_totals(
        nodes.withColumn(SLICE_COLUMN, _slice_index("depth")),
        ["conv_id"],
        ["depth"],
        _OWNED,
    )
    joined = Lookup.of(parent_owners).attach_to(
        running_totals.join(child_counts, "node", "left"), ["parent"]
    )

    def subtree_total(metric: str) -> Column:
        return col(f"{metric}_owned") - (col(f"{metric}_running") - col(metric))

    return joined.select(
        *_NODE,
        "conv_id",
        when(col("depth") > 0, coalesce("owner", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        zeroifnull("n_children").alias("n_children"),
        subtree_total("leaves").alias("n_leaves"),
        subtree_total("saved").alias("saved_tokens"),
    )


def _sum_columns(names: list[str], alias_template: str = "{}") -> list[Column]:
    return [F.sum(name).alias(alias_template.format(name)) for name in names]


def _slice_index(position: str) -> Column:
    return floor(col(position) / SLICE_ROWS)
