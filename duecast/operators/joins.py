"""Skew-tolerant many-to-one joins that spread a hot key's rows across tasks.

Adaptive query execution splits a skewed partition only when both sides come directly from a shuffle. Here the
right side is almost always an aggregate on the join key, so hot keys are detected and salted explicitly.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from duecast.functions.aggregates import row_count
from duecast.functions.hashing import row_salt
from duecast.sources.folders import checkpoint_frame

HOT_KEY_MIN_ROWS = 10_000
SAMPLES_PER_HOT_KEY = 100
# Any key ranked beyond this limit holds under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000
ROWS_PER_SALT = 1_000
SALTS_PER_PARTITION = 4
BROADCAST_THRESHOLD_BYTES = 32 << 20


def find_large_groups(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Return (keys, rows) for the groups with an estimated ``min_rows`` rows or more.

    Sizes are estimated from a sample to avoid a full shuffle. They only affect how a group's rows are
    distributed across tasks: every row is processed, and results do not depend on the estimate.
    """
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / min_rows)
    sizes = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((row_count() / fraction).alias("rows"))
    )
    return sizes.where(col("rows") >= min_rows)


@dataclass(frozen=True)
class HotKeyStats:
    """Hot key statistics from one sampling pass, reusable across operations on the same rows.

    ``sizes`` holds the estimated row counts of the largest ``groups``, keyed by the ``xxhash64`` of the group key.
    """

    keys: Sequence[str]
    groups: DataFrame
    sizes: dict[int, int]

    @classmethod
    def probe(
        cls, df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_MIN_ROWS
    ) -> HotKeyStats:
        groups = find_large_groups(df, keys, min_rows)
        sizes = groups.select(xxhash64(*keys), col("rows").cast("bigint"))
        return cls(
            keys,
            groups,
            dict(sizes.orderBy(desc("rows")).limit(MAX_HOT_KEYS).collect()),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into (non-hot rows, hot rows), treating all large groups as hot, even beyond ``MAX_HOT_KEYS``."""
        if len(self.sizes) < MAX_HOT_KEYS:
            is_hot = xxhash64(*self.keys).isin(list(self.sizes))
            return df.where(~is_hot), df.where(is_hot)
        hot_keys = Lookup.of(self.groups.select(*self.keys))
        return hot_keys.attach_to(df, self.keys, "left_anti"), hot_keys.attach_to(
            df, self.keys, "left_semi"
        )


def salted_join(
    facts: DataFrame,
    dimensions: DataFrame | Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    sized_by: DataFrame | HotKeyStats | None = None,
    hot_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Join ``dimensions``, which have few rows per key, to a possibly skewed ``facts``, shuffling it at most once.

    A hot key's fact rows are spread across multiple salts, and its dimension rows are replicated for each salt.
    Without hot keys these are plain joins. ``how`` must be inner, left, left_semi or left_anti. ``sized_by`` may
    be a DataFrame with the same keys as ``facts`` that is cheaper to scan, or precomputed ``HotKeyStats``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the salted copies")
    dimensions = [dimensions] if isinstance(dimensions, DataFrame) else dimensions
    if not isinstance(sized_by, HotKeyStats):
        sized_by = HotKeyStats.probe(
            facts if sized_by is None else sized_by, keys, hot_rows
        )
    if hot_key_sizes := sized_by.sizes:
        max_salts = SALTS_PER_PARTITION * int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        target_salts = max(max(hot_key_sizes.values()) // ROWS_PER_SALT, 2)
        fact_types = dict(facts.dtypes)
        # Both sides must hash a key as the same type to agree on whether it is hot.
        key_hash = xxhash64(*[col(key).try_cast(fact_types[key]) for key in keys])
        num_salts = when(
            key_hash.isin(list(hot_key_sizes)), min(target_salts, max_salts)
        ).otherwise(1)
        # Dimension rows are replicated for every salt, so task retries are safe even if a row's salt changes.
        facts = facts.withColumn("_salt", pmod(row_salt(facts), num_salts).cast("int"))
        dimensions = [
            dim.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
            for dim in dimensions
        ]
        keys = [*keys, "_salt"]
    return reduce(
        lambda joined, dim: join_on_keys(joined, dim, keys, how, null_safe),
        dimensions,
        facts,
    ).drop("_salt")


@dataclass(frozen=True)
class Lookup:
    """A table that is expected to be small, and is broadcast only if its measured size is within the limit."""

    rows: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(
        cls, df: DataFrame, max_broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
    ) -> Lookup:
        """Checkpoint ``df`` and estimate its size from its length as JSON, which works for any schema."""
        checkpointed_df = checkpoint_frame(df)
        [[size_bytes]] = checkpointed_df.agg(
            zeroifnull(F.sum(octet_length(to_json(struct("*")))))
        ).collect()
        return cls(checkpointed_df, size_bytes <= max_broadcast_bytes)

    def narrow(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Apply a filter or rename without measuring again. ``transform`` must not make the table larger."""
        return Lookup(transform(self.rows), self.fits_broadcast)

    def attach_to(
        self, facts: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        if self.fits_broadcast:
            return facts.join(broadcast(self.rows), list(keys), how)
        return salted_join(facts, self.rows, keys, how)


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Equi-join on key columns with the same names. Null keys match each other if ``null_safe`` is set."""
    if not null_safe:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition: Column = reduce(
        operator.and_,
        [col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()],
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
