"""Approximate aggregations that use mergeable sketches to avoid a full shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    call_function,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from duecast.functions.aggregates import row_count
from duecast.operators.quantiles import QUARTILES

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total count and a load factor of 3/4.
FREQUENT_ITEMS_ERROR = 3.5
FREQUENT_ITEMS_LOAD = 0.75
SKETCH_SHARDS = 16


def approximate_quartiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    rank_error: float = 0.002,
) -> DataFrame:
    """Return the exact count ``n`` and approximate ``q25``, ``q50``, ``q75`` per key and measure with non-null values."""
    accuracy = math.ceil(1 / rank_error)

    def summarize(measure: str) -> Column:
        estimates = percentile_approx(
            col(measure).cast("double"), list(QUARTILES.values()), accuracy
        )
        quartiles = [
            estimates[index].alias(f"q{name}") for index, name in enumerate(QUARTILES)
        ]
        return struct(
            lit(measure).alias("measure"), count(measure).alias("n"), *quartiles
        )

    summaries = df.groupBy(*keys).agg(
        array(*map(summarize, measures)).alias("summaries")
    )
    return summaries.select(*keys, inline("summaries")).where(col("n") > 0)


def build_hll_sketches(
    df: DataFrame, key: Column, value: str, precision: int = 14
) -> DataFrame:
    """Return (key, rows, sketch) with a HyperLogLog sketch of ``value``. Low-cardinality sketches stay compact and exact."""
    return df.groupBy(key.alias("key")).agg(
        row_count().alias("rows"), hll_sketch_agg(value, precision).alias("sketch")
    )


def roll_up_sketches(sketches: DataFrame, key: Column) -> DataFrame:
    """Merge the output of ``build_hll_sketches`` into coarser groups without rescanning the data."""
    return sketches.groupBy(key.alias("key")).agg(
        F.sum("rows").alias("rows"), hll_union_agg("sketch").alias("sketch")
    )


def find_frequent_items(
    df: DataFrame, item: str, k: int, error: float = 1e-4
) -> DataFrame:
    """Return (item, rank, estimate) for the ``k`` most frequent items, with counts within ``error`` times the row count.

    Items are sharded by hash across several sketches so that the shards can be merged in parallel.
    """
    max_items_tracked = max(
        k, math.ceil(FREQUENT_ITEMS_ERROR * FREQUENT_ITEMS_LOAD / error)
    )
    approx_top_k = call_function(
        "approx_top_k", col(item), lit(k), lit(max_items_tracked)
    )
    shards = df.groupBy(pmod(xxhash64(item), lit(SKETCH_SHARDS))).agg(
        approx_top_k.alias("top")
    )
    order_by = [desc("estimate"), asc(item)]
    top_items = (
        shards.select(inline("top")).toDF(item, "estimate").orderBy(*order_by).limit(k)
    )
    return top_items.select(
        item, row_number().over(Window.orderBy(*order_by)).alias("rank"), "estimate"
    )
