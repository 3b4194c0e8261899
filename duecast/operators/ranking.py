"""Per-group ranking metrics and LambdaRank gradients. Ranking windows shuffle only each group's top k rows per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log2,
    nullifzero,
    row_number,
    signum,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from duecast.functions.arrays import array_sum
from duecast.operators.joins import salted_join
from duecast.operators.metrics import SCORE_DECIMALS
from duecast.operators.running import with_row_numbers, slice_by_range


def compute_ranking_metrics(
    scored_df: DataFrame,
    group_keys: Sequence[str],
    score: str,
    relevance: str,
    key: str,
    cutoffs: Sequence[int],
) -> DataFrame:
    """Return ``rows``, ``ndcg`` and ``average_precision`` per group and cutoff ``k``; both metrics are 1 if no row is relevant."""
    k = col("k")
    top_relevances = F.slice("leaders.grade", 1, k)
    ndcg = try_divide(
        _discounted_cumulative_gain(top_relevances),
        _discounted_cumulative_gain(F.slice("ideal", 1, k)),
    )
    average_precision = try_divide(
        _summed_precision(top_relevances), least(k, col("relevant"))
    )
    return (
        _top_k_per_group(scored_df, group_keys, score, relevance, key, max(cutoffs))
        .withColumn("k", explode(lit(list(cutoffs))))
        .select(
            *group_keys,
            "k",
            "rows",
            coalesce(ndcg, lit(1.0)).alias("ndcg"),
            coalesce(average_precision, lit(1.0)).alias("average_precision"),
        )
    )


def compute_lambdarank_gradients(
    scored_df: DataFrame, group_key: str, score: str, relevance: str, key: str, k: int
) -> DataFrame:
    """Return each row's LambdaRank gradient terms (``pull_up``, ``pull_down``) and Hessian (``curvature``).

    ``pull_up`` sums the lambdas against less relevant rows in the group, and ``pull_down`` against more relevant ones.
    A pair's lambda is the change in NDCG@k from swapping the two rows, times the predicted probability of the wrong
    order. A swap has no effect unless one row is in the top ``k``, so pairing each row with only those rows is exact.
    """
    top_k_df = _top_k_per_group(scored_df, [group_key], score, relevance, key, k)
    top_k_df = top_k_df.select(
        group_key,
        "leaders",
        _discounted_cumulative_gain(F.slice("ideal", 1, k)).alias("best"),
    )
    joined_df = salted_join(
        scored_df.select(group_key, score, relevance, key), top_k_df, [group_key]
    )
    pairs = joined_df.withColumn(
        "place", nullifzero(array_position("leaders.key", col(key)))
    )
    pairs = pairs.withColumn("leader", explode("leaders"))

    top_item, rank = col("leader"), col("place")
    relevance_sign = signum(col(relevance) - top_item["grade"])
    # A pair of top-k rows appears twice; count it only where the current row is ranked lower.
    delta_discount = greatest(
        1 / log2(top_item["place"] + 1) - zeroifnull(1 / log2(rank + 1)), lit(0.0)
    )
    delta_ndcg = zeroifnull(
        try_divide(
            F.abs(F.pow(2, relevance) - F.pow(2, top_item["grade"])) * delta_discount,
            "best",
        )
    )
    misorder_prob = 1 / (1 + exp(relevance_sign * (col(score) - top_item["score"])))
    pair_members = [
        struct(col(key), (relevance_sign > 0).alias("up")),
        struct(top_item["key"].alias(key), (relevance_sign < 0).alias("up")),
    ]
    lambdas = pairs.select(
        (delta_ndcg * misorder_prob).alias("pull"),
        misorder_prob.alias("doubt"),
        inline(array(*pair_members)),
    )
    return lambdas.groupBy(key).agg(
        F.sum(col("pull") * col("up").cast("int")).alias("pull_up"),
        F.sum(col("pull") * (~col("up")).cast("int")).alias("pull_down"),
        F.sum(col("pull") * (1 - col("doubt"))).alias("curvature"),
    )


def with_positions(
    scored_df: DataFrame, group_key: str, score: str, key: str
) -> DataFrame:
    """Add ``position``, the 1-based rank by descending score within each group. Scales to groups of any size."""
    order_by = ["_behind", key]
    sliced_df = slice_by_range(
        scored_df.withColumn("_behind", -F.round(score, SCORE_DECIMALS)),
        [group_key, *order_by],
    )
    return (
        with_row_numbers(sliced_df, [group_key], order_by, "position")
        .withColumn("position", col("position") + 1)
        .drop("_behind")
    )


def _top_k_per_group(
    scored_df: DataFrame,
    group_keys: Sequence[str],
    score: str,
    relevance: str,
    key: str,
    k: int,
) -> DataFrame:
    """Return each group's top ``k`` rows as ``leaders`` and its ``ideal`` relevance order, built from counts per grade."""
    score_window = Window.partitionBy(*group_keys).orderBy(
        F.round(score, SCORE_DECIMALS).desc(), key
    )
    ranked_df = scored_df.withColumn("place", row_number().over(score_window)).where(
        col("place") <= k
    )
    top_item = struct(
        "place",
        col(key).alias("key"),
        col(score).alias("score"),
        col(relevance).alias("grade"),
    )
    top_k_df = ranked_df.groupBy(*group_keys).agg(
        sort_array(collect_list(top_item)).alias("leaders")
    )

    repeated_relevances = array_repeat(
        relevance, least(col("count"), lit(k)).cast("int")
    )
    relevance_counts = scored_df.groupBy(*group_keys, relevance).count()
    ideal_df = relevance_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("rows"),
        F.sum(when(col(relevance) > 0, col("count")).otherwise(0)).alias("relevant"),
        sort_array(flatten(collect_list(repeated_relevances)), asc=False).alias(
            "ideal"
        ),
    )
    return top_k_df.join(ideal_df, list(group_keys))


def _discounted_cumulative_gain(relevances: Column) -> Column:
    return array_sum(
        transform(
            relevances,
            lambda relevance, index: (F.pow(2, relevance) - 1) / log2(index + 2),
        )
    )


def _summed_precision(relevances: Column) -> Column:
    hit_positions = array_compact(
        transform(relevances, lambda relevance, index: when(relevance > 0, index + 1))
    )
    return array_sum(
        transform(
            hit_positions, lambda position, earlier_hits: (earlier_hits + 1) / position
        )
    )
