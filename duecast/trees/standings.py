"""LambdaRank gradients and hessians (lambdas), computed locally within each block.

A swap changes NDCG@k only if one of the two rows is in the top k, so each row is paired only with its group's top k.
Rows are sorted by group and then by id, so only a block's first and last group can span other blocks. For these
groups, blocks exchange their top-k entries and then the partial lambdas for them; the training rows are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log2, row_number, when

from duecast.operators.metrics import SCORE_DECIMALS
from duecast.sources.schemas import ID, NUMBER, TEXT, build_schema
from duecast.trees.batches import Batch

# ``behind`` is the sort key (the negated, rounded score), and ``ideal`` is the group's ideal DCG.
TOP_K_SCHEMA = build_schema(
    model=TEXT,
    place=ID,
    key=ID,
    score=NUMBER,
    behind=NUMBER,
    grade=NUMBER,
    ideal=NUMBER,
)
CANDIDATES_SCHEMA = build_schema(k=ID, top_grade=NUMBER)
LAMBDAS_SCHEMA = build_schema(gradient=NUMBER, hessian=NUMBER)


class BlockRanking:
    """One model's ranking of a block's training ``rows``.

    Top-k entries are stored as groups x k matrices, where a NaN grade marks an empty slot. ``rows.notes``, if present,
    holds the global top k of the groups that span blocks, and optionally their total lambdas.
    """

    def __init__(self, model: str, rows: Batch, scores: np.ndarray, k: int) -> None:
        encoded_groups = rows.column("group").dictionary_encode()
        self._model = model
        self._names = encoded_groups.dictionary
        self._group = encoded_groups.indices.to_numpy()
        self._own = dict(
            key=rows["row_id"],
            score=scores,
            behind=-scores.round(SCORE_DECIMALS),
            grade=rows["label"],
        )
        self._discounts = 1 / np.log2(np.arange(k) + 2)

        self._sizes = np.bincount(self._group, minlength=len(self._names))
        self._starts = np.cumsum(self._sizes) - self._sizes
        is_filled = np.arange(k) < self._sizes[:, None]
        top_k_indices = self._lowest(self._own["behind"])
        top_k = {name: values[top_k_indices] for name, values in self._own.items()}
        top_grades = rows["label"][self._lowest(-rows["label"])] * is_filled
        ideal_dcg = np.repeat(
            ((2**top_grades - 1) @ self._discounts)[:, None], k, axis=1
        )
        self._leaders = top_k | dict(
            grade=np.where(is_filled, top_k["grade"], np.nan), ideal=ideal_dcg
        )
        self._top_grades = top_grades
        self._notes = rows.notes and rows.notes.filter(
            pc.equal(rows.notes["model"], model)
        )
        self._correct(self._leaders)

    def candidates(self, groups: pa.Array) -> pa.Table:
        """Return the block's local top-k entries and highest relevance grades for ``groups``."""
        return self._table(
            groups,
            k=np.full(self._top_grades.shape, len(self._discounts)),
            top_grade=self._top_grades,
        )

    def pulls_on_leaders(self, groups: pa.Array) -> pa.Table:
        """Return the top-k entries of ``groups`` with this block's partial lambdas (``LAMBDAS_SCHEMA``)."""
        return self._table(groups, **self._pulls()[2])

    def derivatives(self) -> np.ndarray:
        """Return each row's gradient and hessian, summed over all pairs that include it."""
        rows_by_rank, row_lambdas, top_k_lambdas = self._pulls()
        self._correct(top_k_lambdas)
        for sums, name in zip(row_lambdas, LAMBDAS_SCHEMA.names):
            for rank, rows in enumerate(rows_by_rank):
                sums[rows] += top_k_lambdas[name][self._group[rows], rank]
        return row_lambdas

    def _lowest(self, values: np.ndarray) -> np.ndarray:
        """Return the groups x k row indices of the smallest values, without sorting. Ties go to the earlier row."""
        remaining = values.copy()
        indices = np.empty((len(self._sizes), len(self._discounts)), np.int64)
        for rows in indices.T:
            min_indices = np.flatnonzero(
                ~(
                    remaining
                    > np.minimum.reduceat(remaining, self._starts).repeat(self._sizes)
                )
            )
            rows[:] = min_indices[np.searchsorted(min_indices, self._starts)]
            remaining[rows] = np.inf
        return indices

    def _pulls(self) -> tuple[list[np.ndarray], np.ndarray, dict[str, np.ndarray]]:
        """Compute the pairwise lambdas between the block's rows and their groups' top-k entries.

        Returns the row indices at each rank, each row's lambdas from the top-k entries ranked above it, and each
        top-k entry's lambdas from the rows ranked below it.
        """
        keys, scores, grades, ideal_dcgs = (
            self._leaders[name].T for name in ("key", "score", "grade", "ideal")
        )
        sizes = self._sizes
        is_filled = ~np.isnan(grades)
        row_gains = np.exp2(self._own["grade"])
        matched_rows = [
            np.flatnonzero(key.repeat(sizes) == self._own["key"]) for key in keys
        ]
        rows_by_rank = [
            rows[has_rank[self._group[rows]]]
            for rows, has_rank in zip(matched_rows, is_filled)
        ]
        row_discounts = np.zeros(len(row_gains))
        for rows, discount in zip(rows_by_rank, self._discounts):
            row_discounts[rows] += discount
        top_k_rows = np.flatnonzero(row_discounts > 0)
        top_k_gains = np.exp2(np.where(is_filled, grades, 0))
        normalized_discounts = self._discounts[:, None] / np.where(
            is_filled & (ideal_dcgs != 0), ideal_dcgs, np.inf
        )

        row_lambdas = np.zeros((2, len(row_gains)))
        top_k_lambdas = np.zeros((2, *self._top_grades.shape))
        for rank, discount in enumerate(self._discounts):
            lambdas, misorder_prob = row_gains - top_k_gains[rank].repeat(
                sizes
            ), self._own["score"] - scores[rank].repeat(sizes)
            misorder_prob *= np.copysign(1, lambdas)
            with np.errstate(over="ignore"):
                np.exp(misorder_prob, out=misorder_prob)
            misorder_prob += 1
            np.divide(1, misorder_prob, out=misorder_prob)
            lambdas *= normalized_discounts[rank].repeat(sizes)
            lambdas *= misorder_prob
            lambdas[top_k_rows] *= np.maximum(
                1 - row_discounts[top_k_rows] / discount, 0
            )
            hessians = np.subtract(1, misorder_prob, out=misorder_prob)
            hessians *= np.abs(lambdas)
            row_lambdas[0] -= lambdas
            row_lambdas[1] += hessians
            top_k_lambdas[:, :, rank] = [
                np.add.reduceat(terms, self._starts) for terms in (lambdas, hessians)
            ]
        return rows_by_rank, row_lambdas, dict(zip(LAMBDAS_SCHEMA.names, top_k_lambdas))

    def _correct(self, matrices: dict[str, np.ndarray]) -> None:
        if self._notes:
            global_top_k = self._notes.filter(
                pc.is_in(self._notes["group"], self._names)
            )
            cells = (
                pc.index_in(global_top_k["group"], self._names).to_numpy(),
                global_top_k["place"].to_numpy(),
            )
            for name, matrix in matrices.items():
                matrix[cells] = global_top_k[name].to_numpy()

    def _table(self, groups: pa.Array, **extra_columns: np.ndarray) -> pa.Table:
        is_requested = pc.is_in(self._names, groups).to_numpy(zero_copy_only=False)
        group, rank = np.nonzero(
            is_requested[:, None] & ~np.isnan(self._leaders["grade"])
        )
        key_columns = {
            "group": self._names.take(group),
            "model": pa.repeat(self._model, len(group)),
            "place": rank,
        }
        return pa.table(
            key_columns
            | {
                name: matrix[group, rank]
                for name, matrix in (self._leaders | extra_columns).items()
            }
        )


def select_global_top_k(candidates_df: DataFrame) -> DataFrame:
    """Return each group's global top k (``TOP_K_SCHEMA``). A window partition holds at most k candidates per block."""
    window = Window.partitionBy("model", "group")
    k = col("k")
    ranked_df = candidates_df.withColumn(
        "place", row_number().over(window.orderBy(desc("top_grade")))
    )
    discounted_gain = when(
        col("place") <= k, (F.pow(2, "top_grade") - 1) / log2(col("place") + 1)
    )
    rank = (row_number().over(window.orderBy("behind", "key")) - 1).cast("bigint")
    score_ranked_df = ranked_df.withColumn(
        "ideal", F.sum(discounted_gain).over(window)
    ).withColumn("place", rank)
    return score_ranked_df.where(col("place") < k).select("group", *TOP_K_SCHEMA.names)


def sum_partial_lambdas(partial_lambdas_df: DataFrame) -> DataFrame:
    return partial_lambdas_df.groupBy("group", *TOP_K_SCHEMA.names).agg(
        *[F.sum(name).alias(name) for name in LAMBDAS_SCHEMA.names]
    )
