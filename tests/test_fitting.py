"""Evaluate the compact models on held-out loans."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from duecast.features.inputs import with_model_inputs
from duecast.plans import fitting
from duecast.sources.book import LoanBook
from duecast.trees.classifier import Classifier
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def book(medium_book):
    return medium_book


@pytest.fixture
def rows(run, book) -> pd.DataFrame:
    """Return the plan's output with a ``raw`` score computed by brute-force traversal of the saved model."""
    [model_name] = run_sql(run.output, "SELECT model_name FROM saved_models")[
        0
    ].to_pylist()
    model, trees = brute_force.load_saved_model(run.output, model_name)
    rows = run.rows.to_pandas()
    inputs = brute_force.load_model_inputs(book, "train").set_index("listing_id")
    assert sorted(rows.listing_id) == sorted(
        inputs.index[(inputs.label < 32) | (model_name != "days_early")]
    )
    vectors = inputs.loc[rows.listing_id, model["feature_names"]].values
    return rows.assign(
        raw=[
            sum(brute_force.find_leaf(t["root"], v)["leaf_value"] for t in trees)
            for v in vectors
        ]
    )


def get_last_validation_metric(run) -> float:
    history = (
        pd.read_parquet(run.output / "history.parquet")
        .query("dataset == 'validation'")
        .sort_values("iteration")
    )
    assert history.iteration.tolist() == list(range(1, 21))
    return history.metric_value.iloc[-1]


def check_classifier(
    rows: pd.DataFrame, link=lambda raw: 1 / (1 + np.exp(-raw))
) -> None:
    np.testing.assert_allclose(rows.probability, link(rows.raw), atol=1e-8)
    assert (
        brute_force.auc(rows.probability[rows.held_out], rows.overdue[rows.held_out])
        >= 0.65
    )


@pytest.mark.runs(plan=fitting.fit_overdue_classifier)
def test_balanced_classifier(rows):
    check_classifier(rows)
    train = rows[~rows.held_out]
    assert rows.weight[rows.held_out].isna().all()
    np.testing.assert_allclose(train.groupby("overdue").weight.sum(), len(train) / 2)
    assert np.average(train.probability, weights=train.weight) == pytest.approx(
        0.5, abs=0.05
    )


@pytest.mark.runs(plan=fitting.fit_timing_classifier)
def test_timing_classifier_beats_majority_class_and_reloads(spark, run, medium_book):
    holdout = run.rows.to_pandas().query("held_out")
    assert (
        holdout.predicted_timing == holdout.timing
    ).mean() > holdout.timing.value_counts(normalize=True).max()
    book = LoanBook(spark, medium_book)
    classifier = Classifier.load(spark, str(run.output), "timing")
    assert classifier.classes == ("early", "on_time", "overdue")
    columns = ["listing_id", "predicted_timing", "probabilities"]
    assert_same_rows(
        classifier.predict(with_model_inputs(book, book.train_loans))[columns],
        run.frame[columns],
    )


@pytest.mark.runs(plan=fitting.fit_days_early_regressor)
def test_regressor_beats_mean_baseline(run, rows):
    holdout = rows[rows.held_out]
    mse = ((holdout.prediction - holdout.days_early) ** 2).mean()
    assert (
        mse
        <= 0.97
        * ((rows.days_early[~rows.held_out].mean() - holdout.days_early) ** 2).mean()
    )
    assert get_last_validation_metric(run) == pytest.approx(mse)


@pytest.mark.runs(plan=fitting.fit_gradient_sampled_classifier)
def test_gradient_sampled_classifier(rows):
    check_classifier(rows)
    weight_distribution = (
        rows.last_weight[~rows.held_out].value_counts(normalize=True).to_dict()
    )
    assert weight_distribution == pytest.approx(
        {0.0: 0.7, 1.0: 0.2, 8.0: 0.1}, abs=0.03
    )
    assert not rows.last_weight[rows.held_out].any()


@pytest.mark.runs(plan=fitting.fit_dropout_classifier)
def test_dropout_classifier(rows):
    check_classifier(rows)
    weights = np.array(rows.tree_weights[0])
    assert len(weights) == 20 and 0 < weights.min() < weights.max() <= 0.2


@pytest.mark.runs(plan=fitting.fit_forest_classifier)
def test_forest_classifier(rows):
    check_classifier(rows, link=lambda raw: raw)
    tree_probs = np.array(rows.tree_probabilities.tolist())
    assert tree_probs.shape[1] == 20 and 0 <= tree_probs.min() and tree_probs.max() <= 1
    np.testing.assert_allclose(tree_probs.mean(axis=1), rows.probability)


@pytest.mark.runs(plan=fitting.fit_monotone_classifier)
def test_monotone_classifier(rows):
    check_classifier(rows)
    for delta in (
        rows.probability - rows.p_better_record,
        rows.p_higher_rate - rows.probability,
    ):
        assert delta.min() >= 0 and delta.max() > 0


@pytest.mark.runs(plan=fitting.fit_custom_objective)
def test_custom_loss_beats_constant_baselines_and_underpredicts_days_early(run, rows):
    holdout = rows[rows.held_out]
    train = rows[~rows.held_out]
    np.testing.assert_allclose(
        rows.loss,
        (rows.raw - rows.days_early) ** 2 * (1 + 2 * (rows.raw > rows.days_early)),
    )
    assert holdout.loss.mean() < min(
        fitting.cautious_loss(holdout.days_early, c).mean()
        for c in np.arange(0, 31, 0.01)
    )
    assert train.prediction.mean() < 0.8 * train.days_early.mean()
    assert get_last_validation_metric(run) == pytest.approx(holdout.loss.mean())


@pytest.mark.runs(plan=fitting.fit_loan_ranker)
def test_ranker_orders_held_out_pairs(run, rows):
    holdout = rows.query("held_out")
    pairs = holdout.merge(holdout, on="auditing_date").query(
        "relevance_x > relevance_y"
    )
    assert (np.sign(pairs.score_x - pairs.score_y).mean() + 1) / 2 >= 0.62
    by_date = (
        holdout.sort_values(["score", "listing_id"], ascending=[False, True])
        .groupby("auditing_date")
        .relevance
    )
    ndcg = ((2 ** by_date.first() - 1) / (2 ** by_date.max() - 1)).fillna(1).mean()
    assert get_last_validation_metric(run) == pytest.approx(ndcg)


@pytest.mark.runs(plan=fitting.fit_top_weighted_ranker)
def test_top_weighted_ranker_reports_lambdas_and_improves_ndcg(run, rows):
    def rank_by(scores) -> pd.DataFrame:
        return brute_force.compute_ndcg_lambdas(
            rows.auditing_date, scores, rows.relevance, rows.listing_id, 10
        )

    columns = ["score", "position", "pull_up", "pull_down"]
    np.testing.assert_allclose(rows[columns], rank_by(rows.raw)[columns], atol=1e-9)
    ndcg, baseline = (
        rank_by(scores)[rows.held_out].groupby("group").ndcg.first().mean()
        for scores in (rows.raw, 0.0)
    )
    history = (
        pd.read_parquet(run.output / "history.parquet")
        .pivot(index="iteration", columns="metric")
        .metric_value
    )
    assert (
        ndcg >= baseline + 0.04
        and history.shape == (20, 2)
        and history["ndcg@10"][20] == pytest.approx(ndcg)
    )


@pytest.mark.runs(plan=fitting.continue_training)
def test_continued_training_preserves_base_trees_and_reduces_loss(run, rows, book):
    check_classifier(rows)
    train = rows[~rows.held_out]
    base_loss = brute_force.log_loss(1 / (1 + np.exp(-train.base_score)), train.overdue)
    assert brute_force.log_loss(train.probability, train.overdue) <= 0.995 * base_loss
    base_model, base_trees = brute_force.load_saved_model(book, "overdue")
    _, trees = brute_force.load_saved_model(str(run.output), "overdue")
    assert [tree["root"] for tree in trees[:-10]] == [
        tree["root"] for tree in base_trees[: base_model["best_iteration"]]
    ]
    assert [tree["shrinkage"] for tree in trees[-10:]] == pytest.approx(
        0.2 * 0.9 ** np.arange(10)
    )


@pytest.mark.runs(plan=fitting.cross_validate_repay_day)
def test_cross_validation_ends_at_best_iteration(run, book):
    curve = run.rows.to_pandas().sort_values("iteration")
    losses = np.array(curve.fold_losses.tolist())
    assert (
        curve.iteration.tolist() == list(range(1, len(curve) + 1))
        and losses.shape[1] == 5
    )
    np.testing.assert_allclose(
        curve[["loss_mean", "loss_std"]].values.T,
        [losses.mean(axis=1), losses.std(axis=1)],
    )
    priors = brute_force.load_model_inputs(book, "train").label.value_counts(
        normalize=True
    )
    assert (
        curve.loss_mean.iloc[-1]
        == curve.loss_mean.min()
        < -(priors * np.log(priors)).sum()
    )


def test_cross_validation_beats_class_priors_by_three_percent_on_large_dataset(
    spark, data_root
):
    book = str(data_root / "sf0.1")
    # A short run is enough: its best loss is an upper bound on the full run's best loss.
    curve = fitting.cross_validate_repay_day(
        spark, book, replace(fitting.FOLD_SETTINGS, iterations=8)
    )
    priors = brute_force.load_model_inputs(book, "train").label.value_counts(
        normalize=True
    )
    assert curve.toPandas().loss_mean.min() <= -0.97 * (priors * np.log(priors)).sum()
