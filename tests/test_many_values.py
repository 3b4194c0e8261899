"""Test sparse indicators and high-cardinality categories against dense and brute-force reference implementations."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    sequence,
    transform,
    when,
    zeroifnull,
)

from duecast.features.segments import DIMENSIONS
from duecast.operators.joins import Lookup
from duecast.plans import risk
from duecast.plans.common_sql import LOANS_CTES, PROFILES_CTES, TAG_LISTS_CTES
from duecast.trees import objectives, scoring
from duecast.trees.boosting import Learner, fit_boosted_models
from duecast.trees.category_tree import CategoryTree
from duecast.trees.dataset import TrainingSet
from duecast.trees.journal import IterationJournal
from duecast.trees.settings import TreeSettings
from duecast.trees.sparse import SparseFeatures
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.small_books import write_book

SMALL_SETTINGS = TreeSettings(
    iterations=2, learning_rate=0.5, max_depth=3, min_leaf_rows=10
)
INDICATOR_NAMES_SQL = f"""
WITH {LOANS_CTES}, {PROFILES_CTES}, {TAG_LISTS_CTES},
names AS (
  SELECT user_id, dimension || '_' || segment AS name FROM user_segments WHERE dimension IN {tuple(DIMENSIONS)}
  UNION SELECT user_id, 'tag_' || tag FROM holdings)
SELECT cohort, listing_id, label = 32 AS overdue, coalesce(list(name) FILTER (name IS NOT NULL), []) AS names
FROM loans LEFT JOIN names USING (user_id) GROUP BY ALL"""


@pytest.fixture(scope="module")
def book(medium_book):
    return medium_book


def compute_reference_newton_steps(
    indicators: np.ndarray, mask: np.ndarray, stats: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a tree on a features x loans matrix and return each loan's Newton step.

    ``stats`` contains each loan's gradient, hessian and count.
    """
    total = stats[mask].sum(axis=0)
    right = indicators[:, mask] @ stats[mask]
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            sum(side[:, 0] ** 2 / side[:, 1] for side in (right, total - right))
            - total[0] ** 2 / total[1]
        )
    gains = np.where(np.minimum(right[:, 2], total[2] - right[:, 2]) >= 20, gains, 0)
    if depth == 3 or gains.max() <= 1e-9:
        return mask * (-total[0] / total[1])
    has_feature = indicators[np.argmax(gains >= gains.max() * (1 - 1e-9))] > 0
    return sum(
        compute_reference_newton_steps(indicators, mask & side, stats, depth + 1)
        for side in (has_feature, ~has_feature)
    )


@pytest.mark.parametrize(
    "partition_rows", [1_000, 200], ids=["one partition", "pages in several partitions"]
)
def test_sparse_training_matches_dense_reference(spark, monkeypatch, partition_rows):
    monkeypatch.setattr("duecast.trees.dataset.ROWS_WORTH_A_PARTITION", partition_rows)
    monkeypatch.setattr("duecast.trees.growth.PAGE_INDICATORS", partition_rows // 25)
    monkeypatch.setattr("duecast.trees.growth.MAX_CELLS_PER_TEAM", partition_rows // 2)
    rng = np.random.default_rng(2)
    indicators = rng.random((30, 600)) < 0.15
    x = rng.integers(0, 20, 600) * 1.0
    y = rng.normal(size=30) @ indicators + x / 8 + rng.normal(0, 0.2, 600)
    names = [
        [f"n{index}" for index in np.flatnonzero(row)] * 2 or None
        for row in indicators.T
    ]
    df = spark.createDataFrame(
        pa.table({"listing_id": np.arange(600), "x": x, "y": y, "names": names})
    )
    sparse = SparseFeatures.learn(df, "names")

    def fit_sparse_model(settings: TreeSettings, old=None):
        encoded_df = sparse.attach_to(df, ["listing_id"], "names")
        initial_scores = old and scoring.sparse_raw_scores(
            encoded_df, old, "names", dense=["x"]
        )
        with TrainingSet(
            encoded_df, ["x"], "y", sparse=sparse, start=initial_scores
        ) as dataset:
            return fit_boosted_models(
                dataset,
                [Learner("model", objectives.SquaredError(), settings, continues=old)],
            )[0].model

    model = fit_sparse_model(
        replace(SMALL_SETTINGS, iterations=1), old=fit_sparse_model(SMALL_SETTINGS)
    )
    scores = np.full(600, y.mean())
    for _ in range(3):
        scores += 0.5 * brute_force.fit_best_first_tree(
            np.vstack([x, indicators]), scores - y, np.ones(600), 31, 3, 10
        )
    scored_df = df.select(scoring.sparse_raw_scores(df, model, "names", dense=["x"])[0])
    np.testing.assert_allclose(scored_df.toArrow().column(0), scores, atol=1e-7)
    assert model.thresholds()[0] and 5 < len(model.feature_names) < 31


def test_large_vocabulary_stores_only_nonzero_indicators(spark):
    names = transform(
        sequence(lit(0), lit(24)),
        lambda i: ((col("id") * 25 + i) % 50_000).cast("string"),
    )
    df = spark.range(40_000).withColumns(
        {"names": names, "y": (col("id") % 2_000 == 1_999).cast("int")}
    )
    sparse = SparseFeatures.learn(df, "names")
    with TrainingSet(
        sparse.attach_to(df, ["id"], "names"), [], "y", key="id", sparse=sparse
    ) as dataset:
        [result] = fit_boosted_models(
            dataset,
            [
                Learner(
                    "model",
                    objectives.SquaredError(),
                    replace(SMALL_SETTINGS, min_leaf_rows=20),
                )
            ],
        )
        [[total_bytes]] = dataset.blocks.agg(F.sum(octet_length("block"))).collect()
    assert dataset.bins.indicators == 50_000 and total_bytes < 6 * 25 * 40_000
    # All 25 indicators of the positive rows tie on split gain.
    assert result.model.feature_names == ("49975",)


@pytest.mark.runs(plan=risk.fit_sparse_tag_model)
def test_tag_model_matches_dense_boosting_and_resumes_after_interruption(
    spark, run, book, tmp_path, monkeypatch
):
    loans = run_sql(book, INDICATOR_NAMES_SQL).to_pandas()
    is_training = (loans.cohort == "train").values
    y = (loans.overdue == 1).values
    feature_counts = loans.names[is_training].explode().value_counts()
    frequent_features = sorted(feature_counts.index[feature_counts >= 20])
    indicators = np.array(
        [pd.Index(frequent_features).isin(names) for names in loans.names], float
    ).T
    scores = np.full(len(loans), np.log(y.sum() / (is_training & ~y).sum()))
    for _ in range(20):
        prob = 1 / (1 + np.exp(-scores))
        stats = (
            np.transpose([prob - y, prob * (1 - prob), np.ones(len(y))])
            * is_training[:, None]
        )
        scores += 0.2 * compute_reference_newton_steps(
            indicators, np.ones(len(y), bool), stats, 0
        )
    vocabulary = set(feature_counts.index)
    in_vocab_counts = [len(vocabulary.intersection(names)) for names in loans.names]
    expected = loans[["cohort", "listing_id"]].assign(
        width=len(feature_counts), held_features=in_vocab_counts, score=scores
    )
    assert_same_rows(
        run.rows, pa.table(expected.assign(probability=1 / (1 + np.exp(-scores))))
    )

    def record_and_interrupt(journal, iteration, entry):
        original_add(journal, iteration, entry)
        recorded_iterations.append(iteration)
        if iteration == 12:
            raise InterruptedError

    original_add = IterationJournal.add
    recorded_iterations = []
    monkeypatch.setattr(IterationJournal, "add", record_and_interrupt)
    with pytest.raises(InterruptedError):
        risk.fit_sparse_tag_model(spark, book, str(tmp_path))
    assert_same_rows(risk.fit_sparse_tag_model(spark, book, str(tmp_path)), run.rows, 0)
    assert recorded_iterations == list(range(1, 21))


def test_category_tree_finds_optimal_split_with_null_as_a_category(spark):
    rng = np.random.default_rng(6)
    categories = ["a", "A", "a ", "", None, "男", "b"]
    codes = rng.integers(0, len(categories), 300)
    y = rng.normal(size=len(categories))[codes] + rng.normal(size=300)
    df = spark.createDataFrame(
        pa.table({"kind": [categories[code] for code in codes], "y": y})
    )
    predictions = (
        CategoryTree.fit(df, ["kind"], "y", max_depth=1).place(df).toArrow().to_pandas()
    )

    def compute_split_sse(left: tuple) -> float:
        return sum(
            y[side].var() * side.sum()
            for side in (np.isin(codes, left), ~np.isin(codes, left))
        )

    min_sse = min(
        compute_split_sse(left)
        for size in range(1, len(categories))
        for left in combinations(range(len(categories)), size)
    )
    assert ((predictions.y - predictions.leaf_mean) ** 2).sum() == pytest.approx(
        min_sse
    )


def test_category_sets_above_broadcast_limit_remain_dataframes(
    at_scale, tmp_path, monkeypatch
):
    original_of = Lookup.of
    monkeypatch.setattr(Lookup, "of", lambda df: original_of(df, limit=1_000))
    city = when(col("id") % 3 > 0, col("id") % 30_000)
    train_df = at_scale.range(60_000).withColumns(
        {"city": city, "y": zeroifnull(city) % 2}
    )
    CategoryTree.fit(train_df, ["city"], "y", max_depth=1).save(str(tmp_path))
    tree = CategoryTree.load(at_scale, str(tmp_path))
    unseen_df = train_df.limit(1).withColumn("city", lit(-1))
    assert tree.members.count() == 10_001
    leaf_counts_df = (
        tree.place(train_df.union(unseen_df))
        .groupBy("leaf", "leaf_rows", "leaf_mean")
        .count()
    )
    assert sorted(leaf_counts_df.collect()) == [
        (2, 40_000, 0.0, 40_000),
        (3, 20_000, 1.0, 20_001),
    ]


def test_empty_training_set_yields_single_segment_and_null_score(spark, tmp_path):
    book_dir = write_book(
        tmp_path, test_loans=[(1, 1, date(2024, 2, 1), date(2024, 3, 1), 9.0)]
    )
    assert risk.assign_risk_segments(spark, book_dir).collect() == [
        ("test", 1, 1, 0, None)
    ]
    assert risk.fit_sparse_tag_model(spark, book_dir).collect() == [
        ("test", 1, 0, 0, None, None)
    ]
