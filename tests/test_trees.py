"""Test distributed tree training against single-machine brute-force implementations on synthetic data."""

from __future__ import annotations

import math
import pickle
import tracemalloc
from dataclasses import replace
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import RDD, TaskContext
from pyspark.sql.functions import array, col, greatest, lit, when

from duecast.sources.schemas import create_small_dataframe
from duecast.trees import batches, exact, objectives, residuals, scoring, splits
from duecast.trees.binning import fit_bins
from duecast.trees.boosting import Learner, fit_boosted_models
from duecast.trees.classifier import fit_classifier
from duecast.trees.dataset import TrainingSet, _choose_num_partitions, holdout_part
from duecast.trees.forest import fit_forests
from duecast.trees.journal import IterationJournal
from duecast.trees.model import (
    nodes_from_json,
    nodes_to_json,
    find_leaf_positions,
    unpack_codes,
)
from duecast.trees.settings import BinningSettings, TreeSettings
from duecast.trees.standings import BlockRanking
from duecast.trees.steps import ModelState, Step
from tests import brute_force
from tests.comparing import assert_same_rows

NUM_ROWS = 600
FEATURES = ["a", "b", "c", "constant", "unknown"]
SMALL_SETTINGS = TreeSettings(
    iterations=3, learning_rate=0.5, max_depth=2, min_leaf_rows=10
)


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Return synthetic data with low-cardinality features, so each value gets its own bin and binning is lossless."""
    rng = np.random.default_rng(5)
    a, b, c = rng.integers(0, 40, (3, NUM_ROWS)).astype(float)
    b[rng.random(NUM_ROWS) < 0.2] = np.nan
    y = (
        np.sin(a / 5)
        + np.where(np.isnan(b), 1, b / 20)
        + (a > 20) * c / 30
        + rng.normal(0, 0.3, NUM_ROWS)
    )
    columns = {
        "listing_id": np.arange(NUM_ROWS),
        **dict(zip(FEATURES, [a, b, c, 1.0, np.nan])),
        "y": y,
        "flag": (y > np.median(y)) * 1.0,
        "grade": np.digitize(y, [0.8, 2]) * 1.0,
        "weight": rng.uniform(0.5, 2, NUM_ROWS),
        "day": np.where(np.arange(NUM_ROWS) % 3 == 0, 0, rng.integers(0, 30, NUM_ROWS))
        * 1.0,
        "fold": np.arange(NUM_ROWS) // 150 * 1.0,
    }
    return pd.DataFrame(columns)


@pytest.fixture(scope="module")
def frame(spark, rows):
    schema = ", ".join(
        f"{name} {'bigint' if name == 'listing_id' else 'double'}" for name in rows
    )
    return create_small_dataframe(
        spark, rows.astype(object).where(rows.notna(), None).values.tolist(), schema
    )


def to_feature_matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.ascontiguousarray(rows[FEATURES].values.T)


def fit(frame, label, objective, settings, metrics=None, continues=None, **columns):
    with TrainingSet(frame, FEATURES, label, **columns) as data:
        return fit_boosted_models(
            data,
            [
                Learner(
                    "model", objective, settings, metrics=metrics, continues=continues
                )
            ],
        )[0]


def get_metric_history(result, dataset="validation", metric=None):
    return [
        entry.metric_value
        for entry in result.history
        if entry.dataset == dataset and metric in (None, entry.metric)
    ]


def test_sum_arrays_merges_many_partitions_with_shuffles(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 3)

    def compute_partial_sums(batch):
        yield "all", [len(batch), batch["id"].sum()]
        if batch["id"][0] == 0:
            yield "first", [1]

    sums = batches.sum_arrays(
        spark.range(0, 1000, numPartitions=11), 11, compute_partial_sums
    )
    assert {key: values.tolist() for key, values in sums.items()} == {
        "all": [1000, 499_500],
        "first": [1],
    }


def test_to_blocks_preserves_rows(spark, monkeypatch):
    monkeypatch.setattr(batches, "BLOCK_ROWS", 15_000)
    df = spark.range(0, 50_000, numPartitions=2)
    blocks = batches.to_blocks(df, {"twice": lambda batch: 2.0 * batch["id"][None]})
    assert blocks.count() == 4
    assert_same_rows(batches.map_batches(blocks, batches.Batch.to_table, df.schema), df)
    sums = batches.sum_arrays(
        blocks, 2, lambda batch: [("twice", batch.unpacked("twice", np.float64).sum())]
    )
    assert sums["twice"] == 50_000 * 49_999


def test_packed_matrix_unpacks_after_slicing():
    values = np.arange(12.0).reshape(3, 4)
    np.testing.assert_array_equal(
        batches.unpack_matrix(batches.pack_matrix(values).slice(1, 2), np.float64),
        values.T[1:3],
    )


@pytest.mark.parametrize(("max_leaves", "max_depth"), [(31, 3), (7, None), (2, None)])
def test_regression_trees_match_best_first_brute_force(
    frame, rows, max_leaves, max_depth
):
    settings = replace(
        SMALL_SETTINGS, iterations=2, max_leaves=max_leaves, max_depth=max_depth
    )
    model = fit(frame, "y", objectives.SquaredError(), settings, weight="weight").model
    y, weight = rows.y.values, rows.weight.values
    scores = np.full(NUM_ROWS, np.average(y, weights=weight))
    for _ in range(settings.iterations):
        gradients = (scores - y) * weight
        depth = max_depth or math.inf
        scores += 0.5 * brute_force.fit_best_first_tree(
            to_feature_matrix(rows), gradients, weight, max_leaves, depth, 10
        )
    np.testing.assert_allclose(
        model.raw_scores(to_feature_matrix(rows))[0], scores, atol=1e-7
    )
    for tree in model.trees:
        leaf_counts = np.bincount(
            find_leaf_positions(tree.nodes, to_feature_matrix(rows)),
            minlength=len(tree.nodes),
        )
        assert (leaf_counts == tree.nodes["count"])[tree.nodes["left"] == 0].all()


def test_softmax_trees_match_brute_force(frame, rows):
    model = fit(
        frame,
        "grade",
        objectives.Softmax(3),
        replace(SMALL_SETTINGS, iterations=2),
        weight="weight",
    ).model
    targets = np.arange(3)[:, None] == rows.grade.values
    weight = rows.weight.values
    scores = np.log(np.average(targets, axis=1, weights=weight))[:, None] + np.zeros(
        NUM_ROWS
    )
    for _ in range(2):
        for label, prob in enumerate(np.exp(scores) / np.exp(scores).sum(axis=0)):
            gradients = (prob - targets[label]) * weight
            hessians = 1.5 * prob * (1 - prob) * weight
            scores[label] += 0.5 * brute_force.fit_best_first_tree(
                to_feature_matrix(rows), gradients, hessians, 31, 2, 10
            )
    np.testing.assert_allclose(
        model.raw_scores(to_feature_matrix(rows)), scores, atol=1e-7
    )


def test_regularization_shrinks_and_clips_leaf_values(frame, rows):
    settings = replace(
        SMALL_SETTINGS, iterations=1, learning_rate=1.0, l1=5.0, l2=50.0, max_step=0.5
    )
    [tree] = fit(frame, "y", objectives.SquaredError(), settings).model.trees
    leaves = (rows.y - rows.y.mean()).groupby(
        find_leaf_positions(tree.nodes, to_feature_matrix(rows))
    )
    steps = (
        np.sign(leaves.sum()) * (leaves.sum().abs() - 5).clip(0) / (leaves.size() + 50)
    )
    assert steps.abs().max() > 0.5
    np.testing.assert_allclose(
        tree.nodes["value"][steps.index] - rows.y.mean(),
        steps.clip(-0.5, 0.5),
        atol=1e-9,
    )


@pytest.mark.parametrize(
    "objective",
    [objectives.Softmax(3), objectives.OneVsAll(3)],
    ids=lambda obj: obj.name,
)
def test_recorded_losses_match_model_across_checkpoints(frame, rows, objective):
    settings = replace(
        SMALL_SETTINGS,
        iterations=13,
        max_depth=1,
        row_share=0.5,
        feature_share=0.7,
        resample_every=2,
    )
    metrics = [objective.metric, objectives.MULTI_ERROR]
    result = fit(
        frame,
        "grade",
        objective,
        settings,
        metrics,
        part=holdout_part(col("fold") == 0),
    )
    losses = frame.select(
        "fold", scoring.staged_losses(frame, result.model, "grade").alias("losses")
    ).toPandas()
    for dataset, mask in (
        ("validation", losses.fold == 0),
        ("training", losses.fold > 0),
    ):
        expected = np.mean(losses.losses[mask].tolist(), axis=0)
        np.testing.assert_allclose(
            get_metric_history(result, dataset, "multi_logloss"), expected
        )
    misclassified = (
        result.model.raw_scores(to_feature_matrix(rows)).argmax(axis=0) != rows.grade
    )
    assert get_metric_history(result, metric="multi_error")[-1] == pytest.approx(
        misclassified[rows.fold == 0].mean()
    )


def test_model_is_independent_of_partition_and_block_counts(
    spark, frame, rows, monkeypatch, request
):
    settings = replace(SMALL_SETTINGS, max_depth=1, row_share=0.8)
    baseline = fit(frame, "grade", objectives.Softmax(3), settings)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    limits = {
        "batches.FAN_IN": 3,
        "batches.BLOCK_ROWS": 30,
        "dataset.BYTES_PER_PARTITION": 6_000,
        "growth.MAX_CELLS_PER_TEAM": 200,
        "boosting.CHECKPOINT_TREES": 1,
        "boosting.CHECKPOINT_ITERATIONS": 1,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"duecast.trees.{name}", value)
    partitioned = fit(frame, "grade", objectives.Softmax(3), settings)
    np.testing.assert_allclose(
        partitioned.model.raw_scores(to_feature_matrix(rows)),
        baseline.model.raw_scores(to_feature_matrix(rows)),
    )
    np.testing.assert_allclose(
        get_metric_history(partitioned, "training"),
        get_metric_history(baseline, "training"),
    )


def test_early_stopping_respects_patience(frame):
    settings = replace(SMALL_SETTINGS, iterations=50, learning_rate=1.5, patience=2)
    result = fit(
        frame,
        "y",
        objectives.SquaredError(),
        settings,
        part=holdout_part(col("fold") == 0),
    )
    assert (
        result.model.best_iteration
        == np.argmin(get_metric_history(result)) + 1
        == len(get_metric_history(result)) - 2
    )
    assert len(result.model.used_trees) == result.model.best_iteration


def test_early_stopping_requires_validation_rows(frame):
    with pytest.raises(ValueError, match="validation rows"):
        fit(frame, "y", objectives.SquaredError(), replace(SMALL_SETTINGS, patience=2))


def test_model_is_unaffected_by_holdout_labels_row_order_and_task_retries(frame):
    def compute_derivatives(labels, predicted):
        return predicted - labels, np.ones(len(labels))

    def fail_on_first_attempt(labels, predicted):
        if (
            TaskContext.get().partitionId() == 0
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("this task's executor is gone")
        return compute_derivatives(labels, predicted)

    settings = replace(SMALL_SETTINGS, iterations=2, max_depth=1, row_share=0.5)
    is_holdout = col("fold") == 0
    modified_df = frame.withColumn(
        "y", when(is_holdout, -col("y")).otherwise(col("y"))
    ).repartition(5)
    first = fit(
        frame,
        "y",
        objectives.CustomObjective(compute_derivatives),
        settings,
        part=holdout_part(is_holdout),
    )
    second = fit(
        modified_df,
        "y",
        objectives.CustomObjective(fail_on_first_attempt),
        settings,
        part=holdout_part(is_holdout),
    )
    assert [tree.nodes.tolist() for tree in first.model.trees] == [
        tree.nodes.tolist() for tree in second.model.trees
    ]


def test_warm_start_matches_single_training_run(frame, rows):
    rates = [0.5, 0.3, 0.1]
    full_model = fit(
        frame,
        "flag",
        objectives.BinaryLogLoss(),
        replace(SMALL_SETTINGS, schedules={"learning_rate": rates}),
    ).model
    init_model = full_model.through(1)
    settings = replace(
        SMALL_SETTINGS, iterations=2, schedules={"learning_rate": lambda i: rates[i]}
    )
    init_scores = scoring.raw_scores(frame, init_model)
    continued_model = fit(
        frame,
        "flag",
        objectives.BinaryLogLoss(),
        settings,
        continues=init_model,
        start=init_scores,
    ).model
    assert [(tree.iteration, tree.shrinkage) for tree in continued_model.trees] == list(
        enumerate(rates, 1)
    )
    np.testing.assert_allclose(
        continued_model.raw_scores(to_feature_matrix(rows)),
        full_model.raw_scores(to_feature_matrix(rows)),
        atol=1e-7,
    )


def test_dropout_records_loss_of_reweighted_trees(frame, rows):
    result = fit(
        frame,
        "grade",
        objectives.Softmax(3),
        replace(SMALL_SETTINGS, iterations=14, max_depth=1, dropout=0.3),
    )
    probs = objectives.Softmax(3).predictions(
        result.model.raw_scores(to_feature_matrix(rows))
    )
    loss = -np.log(probs[rows.grade.astype(int), np.arange(NUM_ROWS)]).mean()
    assert get_metric_history(result, "training")[-1] == pytest.approx(loss)
    assert len({tree.shrinkage for tree in result.model.trees}) > 2


def test_gradient_sampling_keeps_rows_with_largest_errors(frame, rows):
    settings = replace(
        SMALL_SETTINGS, iterations=2, top_gradient_share=0.2, row_share=0.25
    )
    result = fit(frame, "y", objectives.SquaredError(), settings)
    weights = (
        result.last_weights().toPandas().sort_values("row_id").sample_weight.values
    )
    errors = np.abs(
        result.model.through(1).raw_scores(to_feature_matrix(rows))[0] - rows.y.values
    )
    assert set(np.flatnonzero(weights == 1)) == set(
        np.argsort(-errors)[: NUM_ROWS // 5]
    )
    assert set(weights) == {0, 1, 4}


def test_monotone_constraints_hold_and_zero_gain_factor_excludes_feature(frame, rows):
    settings = replace(
        SMALL_SETTINGS,
        max_depth=4,
        directions={"a": 1, "b": -1},
        gain_factors={"c": 0.0},
    )
    model = fit(
        frame.withColumn("b", 40 - col("b")), "y", objectives.SquaredError(), settings
    ).model
    assert {
        FEATURES[index]
        for tree in model.trees
        for index in tree.nodes["feature"]
        if index >= 0
    } == {"a", "b"}
    for name, sign in settings.directions.items():
        sweep = [
            model.raw_scores(to_feature_matrix(rows.assign(**{name: float(value)})))[0]
            for value in range(-1, 42)
        ]
        assert (sign * np.diff(sweep, axis=0) >= 0).all()


def test_binary_classifier_applies_class_weights_and_decodes_string_labels(frame, rows):
    labeled_df = frame.withColumn(
        "answer", when(col("grade") == 2, "yes").otherwise("no")
    )
    classifier = fit_classifier(
        labeled_df,
        FEATURES,
        "answer",
        SMALL_SETTINGS,
        weight="weight",
        class_weights={"yes": 3},
    )
    weight = col("weight") * when(col("grade") == 2, 3).otherwise(1)
    baseline = fit(
        frame,
        (col("grade") == 2).cast("int"),
        objectives.BinaryLogLoss(),
        SMALL_SETTINGS,
        weight=weight,
    ).model
    prob = objectives.BinaryLogLoss().predictions(
        baseline.raw_scores(to_feature_matrix(rows))
    )[0]
    predicted = classifier.predict(labeled_df).toPandas()
    np.testing.assert_allclose(
        predicted.probabilities.tolist(), np.transpose([1 - prob, prob])
    )
    assert (
        predicted.predicted_answer.tolist()
        == np.where(prob > 0.5, "yes", "no").tolist()
    )
    with pytest.raises(ValueError, match="classes"):
        fit_classifier(frame, FEATURES, "constant", SMALL_SETTINGS)


def test_forests_with_refitted_leaves_predict_leaf_means_of_labeled_rows(frame, rows):
    settings = replace(SMALL_SETTINGS, iterations=4, row_share=0.5)
    with TrainingSet(frame, ["a", "c"], array("y", "b")) as data:
        forests = fit_forests(data, ["y", "b"], settings, settle=True)
    for forest in forests:
        labeled_rows = rows.dropna(subset=forest.name)
        features = np.ascontiguousarray(labeled_rows[["a", "c"]].values.T)
        leaves = [find_leaf_positions(tree.nodes, features) for tree in forest.trees]
        means = [
            labeled_rows[forest.name].groupby(positions).transform("mean")
            for positions in leaves
        ]
        np.testing.assert_allclose(
            forest.raw_scores(features)[0], np.mean(means, axis=0)
        )
        assert len({tree.nodes.tobytes() for tree in forest.trees}) > 1


def test_model_is_constant_without_usable_features_or_rows(frame, rows):
    with TrainingSet(frame, ["constant", "unknown"], "y") as data:
        model = fit_boosted_models(
            data, [Learner("model", objectives.SquaredError(), SMALL_SETTINGS)]
        )[0].model
    assert frame.select(scoring.prediction(frame, model)).distinct().collect() == [
        (pytest.approx(rows.y.mean()),)
    ]
    assert (
        not fit(frame.limit(0), "y", objectives.SquaredError(), SMALL_SETTINGS)
        .model.raw_scores(to_feature_matrix(rows))
        .any()
    )
    with TrainingSet(frame, [], "y") as data:
        [forest] = fit_forests(data, ["y"], SMALL_SETTINGS, settle=True)
    assert frame.select(scoring.prediction(frame, forest)).first()[0] == pytest.approx(
        rows.y.mean()
    )


@pytest.mark.parametrize(
    ("label", "objective"),
    [
        ("b", objectives.SquaredError()),
        ("y", objectives.BinaryLogLoss()),
        ("grade", objectives.Softmax(2)),
    ],
)
def test_rejects_invalid_labels(frame, label, objective):
    with pytest.raises(ValueError, match="label"):
        fit(frame, label, objective, SMALL_SETTINGS)


@pytest.mark.parametrize(
    "changes",
    [
        {"row_share": 0},
        {"max_leaves": 1},
        {"dropout": 0.1, "patience": 3},
        {"schedules": {"l2": [1.0]}},
    ],
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        replace(SMALL_SETTINGS, **changes)


def test_classifier_refit_uses_newton_steps(frame, rows, monkeypatch):
    monkeypatch.setattr(residuals, "CHECKPOINT_TREES", 2)
    original_model = fit(
        frame, "flag", objectives.BinaryLogLoss(), SMALL_SETTINGS
    ).model
    refitted_model, _ = residuals.refit(
        frame, original_model, 1 - col("flag"), decay=0.25
    )
    scores = np.zeros(NUM_ROWS)
    for tree in original_model.trees:
        prob = pd.Series(1 / (1 + np.exp(-scores)))
        leaves = find_leaf_positions(tree.nodes, to_feature_matrix(rows))
        residual = 1 - rows.flag - prob
        hessian = prob * (1 - prob)
        step = residual.groupby(leaves).transform("sum") / hessian.groupby(
            leaves
        ).transform("sum")
        scores += (
            0.25 * tree.predict(to_feature_matrix(rows))
            + 0.75 * tree.shrinkage * step.values
        )
    np.testing.assert_allclose(
        refitted_model.raw_scores(to_feature_matrix(rows))[0], scores
    )


def test_fit_stumps_returns_empty_without_valid_split(frame):
    assert exact.fit_stumps(frame, FEATURES, "y", 3, 0.2, min_rows=NUM_ROWS) == []
    assert exact.fit_stumps(frame.limit(0), FEATURES, "y", 3, 0.2) == []


def test_fit_stumps_breaks_ties_by_smallest_feature_name_and_threshold(frame, rows):
    [stump] = exact.fit_stumps(frame, ["c", "a"], "constant", 1, 0.2)
    assert (stump.feature, stump.threshold) == ("a", np.sort(rows.a)[19])


def test_sliced_search_of_large_bins_matches_windowed_search(
    at_scale, frame, monkeypatch
):
    continuous_df = frame.withColumn("x", col("a") + col("weight"))
    windowed_stumps = exact.fit_stumps(continuous_df, ["x", "b"], "y", 2, 0.5)
    monkeypatch.setattr(exact, "WINDOW_ROWS", 0)
    for sliced, windowed in zip(
        exact.fit_stumps(continuous_df, ["x", "b"], "y", 2, 0.5),
        windowed_stumps,
        strict=True,
    ):
        assert sliced == pytest.approx(windowed)


def test_splits_on_sparse_binary_features(spark):
    flags = {f"flag_{n}": (col("id") % 200_000 == n).cast("int") for n in range(8)}
    sparse_df = spark.range(600_000).withColumns({**flags, "y": sum(flags.values())})
    with TrainingSet(sparse_df, list(flags), "y", key="id") as data:
        [result] = fit_boosted_models(
            data,
            [
                Learner(
                    "model", objectives.SquaredError(), TreeSettings(1, min_leaf_rows=1)
                )
            ],
        )
    assert result.model.thresholds() == [[0.0]] * 8
    assert (
        fit_bins(
            sparse_df, list(flags), "id", 600_000, BinningSettings(sample_rows=100)
        ).sizes.max()
        == 2
    )


def test_bin_edges_are_exact_quantiles(at_scale):
    df = at_scale.range(3_000, numPartitions=5).withColumn(
        "x", greatest(col("id"), lit(999))
    )
    [edges] = fit_bins(df, ["x"], "id", 3_000, BinningSettings(max_bins=10)).edges
    assert edges.tolist() == [999, 1199, 1499, 1799, 2099, 2399, 2699]


def test_collected_size_is_independent_of_partition_and_bin_counts(frame, monkeypatch):
    def measure_collected_sizes(max_bins: int, rows_per_partition: int) -> list[int]:
        monkeypatch.setattr(
            "duecast.trees.dataset.BYTES_PER_PARTITION", rows_per_partition * 42
        )
        sizes, to_arrow = [], type(frame).toArrow

        def spy_to_arrow(df):
            table = to_arrow(df)
            sizes.append(sum(map(len, table["sums"].to_pylist())))
            return table

        data = TrainingSet(
            frame, ["a", "weight"], "y", binning=BinningSettings(max_bins)
        )
        with data, monkeypatch.context() as patch:
            assert (
                data.partitions == NUM_ROWS // rows_per_partition
                and data.bins.sizes.max() == max_bins + 1
            )
            patch.setattr(type(frame), "toArrow", spy_to_arrow)
            fit_boosted_models(
                data,
                [
                    Learner(
                        "model",
                        objectives.SquaredError(),
                        replace(SMALL_SETTINGS, iterations=1),
                    )
                ],
            )
        return sizes

    baseline_sizes = measure_collected_sizes(max_bins=8, rows_per_partition=300)
    assert (
        measure_collected_sizes(max_bins=255, rows_per_partition=30) == baseline_sizes
        and max(baseline_sizes) < 300
    )


def test_tree_traversal_matches_evaluating_every_split(frame, rows, monkeypatch):
    with TrainingSet(frame, FEATURES, "y") as data:
        [forest] = fit_forests(
            data, ["y"], TreeSettings(1, max_leaves=100, min_leaf_rows=1)
        )
    nodes = forest.trees[0].nodes
    exhaustive_leaves = find_leaf_positions(nodes, to_feature_matrix(rows))
    monkeypatch.setattr("duecast.trees.model.SMALL_TREE", 1)
    traversal_leaves = find_leaf_positions(nodes, to_feature_matrix(rows))
    assert len(nodes) == 199 and (traversal_leaves == exhaustive_leaves).all()
    assert (np.bincount(traversal_leaves, minlength=199) == nodes["count"])[
        nodes["left"] == 0
    ].all()


def test_categorical_split_selects_optimal_subset(frame, rows):
    categories = rows.listing_id.values % 6
    y = rows.y.values + np.array([0, 3, 0.5, 2.5, -1, 4])[categories]
    offset = lit([0.0, 3.0, 0.5, 2.5, -1.0, 4.0])[col("listing_id") % 6]
    categorical_df = frame.withColumns(
        {"kind": col("listing_id") % 6, "y": col("y") + offset}
    )
    with TrainingSet(
        categorical_df, ["kind"], "y", binning=BinningSettings(categorical=["kind"])
    ) as data:
        stump_settings = TreeSettings(iterations=1, learning_rate=1, max_depth=1)
        [result] = fit_boosted_models(
            data, [Learner("model", objectives.SquaredError(), stump_settings)]
        )

    def compute_sse(left: tuple) -> float:
        return sum(
            y[mask].var() * mask.sum()
            for mask in (np.isin(categories, left), ~np.isin(categories, left))
        )

    nodes = nodes_from_json(nodes_to_json(result.model.trees[0].nodes))
    min_sse = min(
        compute_sse(left)
        for size in range(1, 6)
        for left in combinations(range(6), size)
    )
    assert (
        compute_sse(unpack_codes(nodes["members"][0]))
        == pytest.approx(min_sse)
        == get_metric_history(result, "training")[0] * NUM_ROWS
    )
    assert find_leaf_positions(nodes, np.array([[0, 1, 2, 3, np.nan]])).tolist() == [
        2,
        1,
        2,
        1,
        1,
    ]


@pytest.mark.parametrize("cities", [1_000, 70_000])
def test_high_cardinality_categorical_split_matches_exact_search(spark, cities):
    rng = np.random.default_rng(cities)
    city = np.r_[np.arange(cities), rng.integers(0, cities, cities)]
    y = rng.normal(size=cities)[city] + rng.normal(0, 0.5, len(city))
    loans_df = spark.createDataFrame(
        pa.table({"listing_id": np.arange(len(city)), "city": city, "y": y})
    )
    with TrainingSet(
        loans_df, ["city"], "y", binning=BinningSettings(categorical=["city"])
    ) as data:
        stump_settings = TreeSettings(
            iterations=1, learning_rate=1, max_depth=1, category_smoothing=0
        )
        [result] = fit_boosted_models(
            data, [Learner("model", objectives.SquaredError(), stump_settings)]
        )

    city_stats = (
        pd.Series(y)
        .groupby(city)
        .agg(["mean", "sum", "size"])
        .sort_values("mean", ascending=False)
    )
    left_sum = city_stats["sum"].cumsum()[:-1]
    left_count = city_stats["size"].cumsum()[:-1]
    min_sse = (y**2).sum() - (
        left_sum**2 / left_count + (y.sum() - left_sum) ** 2 / (len(y) - left_count)
    ).max()
    nodes = nodes_from_json(nodes_to_json(result.model.trees[0].nodes))
    left_categories = unpack_codes(nodes["members"][0])
    assert set(left_categories) == set(city_stats.index[: len(left_categories)])
    predicted = nodes["value"][find_leaf_positions(nodes, city[None].astype(float))]
    assert (
        ((predicted - y) ** 2).sum()
        == pytest.approx(min_sse, rel=2e-6)
        == get_metric_history(result, "training")[0] * len(y)
    )


def test_histogram_subtraction_aggregates_only_smaller_sibling_and_matches_brute_force(
    spark, frame, rows, monkeypatch
):
    rows_aggregated = spark.sparkContext.accumulator(0)
    original_histograms = splits.BinSearch.histograms

    def spy_histograms(search, *args):
        sums = original_histograms(search, *args)
        rows_aggregated.add(int(sums[2 * search.cells :].sum()) // len(search.features))
        return sums

    monkeypatch.setattr(
        "duecast.trees.growth.BinSearch",
        type("Counted", (splits.BinSearch,), {"histograms": spy_histograms}),
    )
    monkeypatch.setattr("duecast.trees.dataset.ROWS_WORTH_A_PARTITION", NUM_ROWS // 2)
    settings = replace(SMALL_SETTINGS, iterations=1, learning_rate=1.0, max_depth=4)
    model = fit(frame, "y", objectives.SquaredError(), settings).model
    steps = brute_force.fit_best_first_tree(
        to_feature_matrix(rows),
        rows.y.mean() - rows.y.values,
        np.ones(NUM_ROWS),
        31,
        4,
        10,
    )
    np.testing.assert_allclose(
        model.raw_scores(to_feature_matrix(rows))[0], rows.y.mean() + steps, atol=1e-7
    )
    assert NUM_ROWS < rows_aggregated.value <= NUM_ROWS + 3 * NUM_ROWS // 2


@pytest.mark.parametrize(
    "changes",
    [{"dropout": 0.3}, {"patience": 2, "learning_rate": 1.5}],
    ids=["dropout", "stop"],
)
def test_interrupted_fit_resumes_from_journal_with_same_model(
    frame, tmp_path, monkeypatch, changes
):
    def summarize(result) -> tuple:
        trees = [
            (tree.shrinkage, nodes_to_json(tree.nodes)) for tree in result.model.trees
        ]
        return trees, result.history, result.model.best_iteration

    def add_or_interrupt(journal, iteration, entry):
        if iteration == 4 and len(calls) == 3:
            calls.append("stop")
            raise InterruptedError
        calls.append(iteration)
        original_add(journal, iteration, entry)

    settings = replace(
        SMALL_SETTINGS,
        iterations=8,
        row_share=0.6,
        resample_every=2,
        feature_share=0.7,
        **changes,
    )
    learners = [Learner("model", objectives.Softmax(3), settings)]
    original_add = IterationJournal.add
    calls = []
    monkeypatch.setattr(IterationJournal, "add", add_or_interrupt)

    def run_fit(rows, journal):
        with TrainingSet(
            rows, FEATURES, "grade", part=holdout_part(col("fold") == 0)
        ) as data:
            return fit_boosted_models(data, learners, journal=journal)[0]

    baseline = run_fit(frame, None)
    with pytest.raises(InterruptedError):
        run_fit(frame, str(tmp_path))
    assert summarize(run_fit(frame.repartition(3), str(tmp_path))) == summarize(
        baseline
    )
    assert summarize(run_fit(frame, str(tmp_path))) == summarize(baseline)
    assert calls == [1, 2, 3, "stop", *range(4, baseline.model.last_iteration + 1)]
    run_fit(frame.withColumn("grade", 2 - col("grade")), str(tmp_path))
    assert calls.count(1) == 2


@pytest.mark.parametrize(
    ("partition_rows", "shipped_rows"),
    [(NUM_ROWS, NUM_ROWS), (75, NUM_ROWS), (200, 5)],
    ids=["one block", "blocks", "many groups"],
)
def test_lambdarank_matches_brute_force_pairwise_gradients(
    frame, rows, monkeypatch, partition_rows, shipped_rows
):
    monkeypatch.setattr(
        "duecast.trees.dataset.BYTES_PER_PARTITION", partition_rows * 45
    )
    monkeypatch.setattr("duecast.trees.dataset.MAX_SHIPPED_ROWS", shipped_rows)
    settings = replace(SMALL_SETTINGS, iterations=2, min_leaf_rows=40)
    cutoffs = {9: 4, 1: 2}
    learners = [
        Learner(f"@{k}", objectives.LambdaRank(k=k), settings, {"out": fold})
        for fold, k in cutoffs.items()
    ]
    with TrainingSet(frame, FEATURES, "grade", group="day", part="fold") as data:
        results = fit_boosted_models(data, learners)
        assert data.blocks.count() == NUM_ROWS // partition_rows
    for (fold, k), result in zip(cutoffs.items(), results):
        train_rows = rows[rows.fold != fold].reset_index()
        scores = np.zeros(len(train_rows))
        for _ in range(settings.iterations):
            lambdas = brute_force.compute_ndcg_lambdas(
                train_rows.day, scores, train_rows.grade, train_rows.listing_id, k
            )
            gradients = (lambdas.pull_down - lambdas.pull_up).values
            scores += 0.5 * brute_force.fit_best_first_tree(
                to_feature_matrix(train_rows),
                gradients,
                lambdas.curvature.values,
                31,
                2,
                40,
            )
        np.testing.assert_allclose(
            result.model.raw_scores(to_feature_matrix(train_rows))[0], scores, atol=1e-7
        )


@pytest.mark.parametrize(
    ("first_only", "stopped_by", "last"),
    [(False, ("b", "stuck"), 3), (True, ("b", "l2"), 4)],
)
def test_any_monitored_metric_can_trigger_early_stopping(
    frame, first_only, stopped_by, last
):
    metrics = [
        objectives.SquaredError.metric,
        objectives.RowMetric("stuck", lambda labels, _: labels),
    ]
    settings = replace(
        SMALL_SETTINGS,
        iterations=4,
        max_depth=1,
        patience=2,
        first_metric_only=first_only,
    )
    learner = Learner(
        "model",
        objectives.SquaredError(),
        settings,
        {"empty": 9, "b": 1, "c": 2},
        metrics,
    )
    with TrainingSet(frame, FEATURES, "y", part="fold") as data:
        [result] = fit_boosted_models(data, [learner])
    assert (result.stopped_by, result.model.last_iteration) == (stopped_by, last)
    assert (
        result.model.best_iteration
        == np.argmin(get_metric_history(result, *stopped_by)) + 1
    )


def test_multiclass_gradients_allocate_about_one_copy_of_scores():
    rng = np.random.default_rng(1)
    objective = objectives.Softmax(33)
    num_rows = 20_000
    scores = rng.normal(size=(33, num_rows))
    columns = {
        "row_id": np.arange(num_rows),
        "label": rng.integers(0, 33, num_rows) * 1.0,
        "weight": np.ones(num_rows),
    }
    packed = {
        "uint8_bins": batches.pack_matrix(np.ones((1, num_rows), np.uint8)),
        "model": batches.pack_matrix(scores),
    }
    batch = batches.Batch(
        pa.record_batch({**columns, "part": np.full(num_rows, -1), **packed})
    )
    step = Step(ModelState("model", objective, [0], np.zeros(33), []), 1.0, 0)
    expected_derivatives = zip(*objective.derivatives(scores, batch))
    tracemalloc.start()
    try:
        for (_, _, *actual), expected in zip(
            step.tree_inputs(batch, step.tree_names), expected_derivatives, strict=True
        ):
            assert all(map(np.array_equal, actual, expected))
        assert tracemalloc.get_traced_memory()[1] < 1.5 * scores.nbytes
    finally:
        tracemalloc.stop()


def test_scores_are_checkpointed_periodically_and_survive_cache_loss(
    frame, monkeypatch
):
    def increment_scores(batch):
        return 1 + (
            batch.unpacked("scores", np.float64)
            if "scores" in batch
            else np.zeros((2, len(batch)))
        )

    def sum_scores(data: TrainingSet) -> float:
        return data.sum(
            lambda batch: [("scores", batch.unpacked("scores", np.float64).sum())]
        )["scores"][0]

    def make_checkpoint_spy(checkpoint):
        return lambda blocks: checkpointed_versions.append(version) or checkpoint(
            blocks
        )

    checkpointed_versions = []
    monkeypatch.setattr("duecast.trees.dataset.MAX_CACHED_VERSIONS", 3)
    with TrainingSet(frame, FEATURES, "y") as data:
        for cls in (type(frame), RDD):
            monkeypatch.setattr(cls, "checkpoint", make_checkpoint_spy(cls.checkpoint))
        for version in range(1, 7):
            data.store({"scores": increment_scores})
        assert checkpointed_versions == [4] and sum_scores(data) == 6 * 2 * NUM_ROWS
    assert sum_scores(data) == 6 * 2 * NUM_ROWS and data.blocks.count() == 1


def test_pickled_trees_have_low_serialization_overhead():
    trees = [nodes_from_json(f'{{"leaf_value": {value}}}') for value in range(1_000)]
    assert len(pickle.dumps(trees)) < 2.5 * sum(nodes.nbytes for nodes in trees)


def test_single_key_sum_is_merged_in_one_partition(spark):
    def finalize(key, total, previous):
        return total.tolist(), total

    ids_df = spark.range(0, 100, numPartitions=4)
    results, retained_df = batches.sum_and_finish(
        ids_df, 4, lambda batch: [("rows", len(batch))], finalize, keep=True, keys=1
    )
    assert results == {"rows": [100]} and retained_df.rdd.getNumPartitions() == 1


def test_multiclass_step_replays_at_most_three_iterations(frame, monkeypatch):
    replay_counts = []
    settings = replace(SMALL_SETTINGS, iterations=6, max_depth=1)

    def spy_step(model, *args):
        replay_counts.append(len(model.changes))
        return Step(model, *args)

    monkeypatch.setattr("duecast.trees.boosting.Step", spy_step)
    fit(frame, col("a") % 10, objectives.Softmax(10), settings)
    assert replay_counts == [0, 10, 20, 30, 0, 10]


def test_partition_count_is_multiple_of_parallelism_for_large_training_sets():
    mock_spark = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=8))
    assert [
        _choose_num_partitions(mock_spark, 4_000_000, gigabytes << 30)
        for gigabytes in (1, 3, 5)
    ] == [8, 16, 24]


def test_partition_count_uses_all_cores_when_too_few_remain_for_second_task_group():
    mock_spark = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=12))
    assert [
        _choose_num_partitions(mock_spark, num_rows, 0)
        for num_rows in (0, 40_000, 300_000, 400_000, 10**7)
    ] == [1, 1, 6, 12, 12]


def test_ranking_gradients_of_large_groups_avoid_rows_by_top_k_matrix():
    rng = np.random.default_rng(2)
    num_rows = 20_000
    k = 30
    columns = {
        "row_id": np.arange(num_rows),
        "group": np.arange(num_rows) // 7_000,
        "label": rng.integers(0, 3, num_rows),
    }
    batch = batches.Batch(pa.record_batch(columns | {"label": columns["label"] * 1.0}))
    tracemalloc.start()
    try:
        gradients, hessians = BlockRanking(
            "model", batch, rng.normal(size=num_rows).round(1), k
        ).derivatives()
        assert tracemalloc.get_traced_memory()[1] < 8 * num_rows * k
    finally:
        tracemalloc.stop()
    assert gradients.sum() == pytest.approx(0, abs=1e-8) and (hessians > 0).all()
