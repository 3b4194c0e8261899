"""Test plans with no SQL equivalent against brute-force references or their documented invariants."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from duecast.features.inputs import MODEL_INPUTS
from duecast.jobs.split import read_validation_days
from duecast.plans import estimates, fitting, predictions, training_data
from duecast.plans.common_sql import PROFILES_CTES, IS_REPAID, TAG_TEXT
from tests import brute_force
from tests.comparing import run_sql


def test_contributions_are_shapley_values(spark, odd_book):
    actual = predictions.predict_contributions(spark, odd_book).toPandas()
    actual = actual.pivot(index="listing_id", columns="feature", values="contribution")
    model, trees = brute_force.load_saved_model(odd_book, "overdue")
    feature_names = model["feature_names"]
    roots = [tree["root"] for tree in trees[: model["best_iteration"]]]
    inputs = brute_force.load_model_inputs(odd_book, "test").set_index("listing_id")[
        feature_names
    ]
    for listing_id, row in inputs.iterrows():
        score = sum(
            brute_force.find_leaf(root, row.values)["leaf_value"] for root in roots
        )
        assert actual.loc[listing_id].sum() == pytest.approx(score, abs=1e-10)
    # Check one loan per distinct pattern of missing features.
    for listing_id, row in inputs[~inputs.isna().duplicated()].iterrows():
        expected = brute_force.shapley_values(roots, row.values)
        np.testing.assert_allclose(
            actual.loc[listing_id, [*feature_names, "expected_value"]],
            expected,
            atol=1e-12,
        )


def test_stumps_match_exhaustive_search(at_scale, odd_book):
    loans = brute_force.load_model_inputs(odd_book, "train").query("label < 32")
    feature_names = sorted(MODEL_INPUTS)
    residuals = loans.label.values - loans.label.mean()
    stumps = sorted(fitting.boost_stumps(at_scale, odd_book).collect())
    assert [stump.iteration for stump in stumps] == list(range(1, 21))
    for stump in stumps:
        best_split = brute_force.best_cut(
            loans[feature_names].values.T,
            residuals,
            np.ones(len(loans)),
            20,
            null_sides=[False],
        )
        _, feature_index, threshold, left_mask = best_split
        leaf_values = (
            0.2 * residuals[left_mask].mean(),
            0.2 * residuals[~left_mask].mean(),
        )
        residuals = residuals - np.where(left_mask, *leaf_values)
        assert stump.feature == feature_names[feature_index]
        assert stump[2:] == pytest.approx(
            (threshold, *leaf_values, (residuals**2).mean()), rel=1e-9
        )


def test_refitted_leaves_match_row_by_row_refit(spark, odd_book, tmp_path):
    actual = {
        row[:2]: row[2:]
        for row in fitting.refit_leaves(spark, odd_book, str(tmp_path)).collect()
    }
    model, trees = brute_force.load_saved_model(odd_book, "days_early")
    _, saved_trees = brute_force.load_saved_model(str(tmp_path), "days_early")
    loans = brute_force.load_model_inputs(odd_book, "train").query("label < 32")
    inputs = loans[model["feature_names"]].values
    residuals = loans.label.values.astype(float)
    for tree, saved_tree in zip(trees, saved_trees, strict=True):
        leaf_indices = np.array(
            [brute_force.find_leaf(tree["root"], row)["leaf_index"] for row in inputs]
        )
        for leaf, saved_leaf in zip(
            brute_force.leaves(tree["root"]),
            brute_force.leaves(saved_tree["root"]),
            strict=True,
        ):
            in_leaf = leaf_indices == leaf["leaf_index"]
            value = 0.9 * leaf["leaf_value"] + 0.1 * (
                tree["shrinkage"] * residuals[in_leaf].mean() if in_leaf.any() else 0
            )
            residuals[in_leaf] -= value
            expected = in_leaf.sum(), leaf["leaf_value"], value
            assert actual.pop((tree["iteration"], leaf["leaf_index"])) == pytest.approx(
                expected
            )
            assert saved_leaf["leaf_value"] == pytest.approx(value)
    assert not actual


def test_quantile_bins_are_balanced_and_count_every_loan(spark, medium_book):
    report = (
        training_data.feature_quantile_bins(spark, medium_book)
        .toPandas()
        .sort_values("bin")
    )
    cohorts = {
        cohort: brute_force.load_model_inputs(medium_book, cohort)
        for cohort in ("train", "test")
    }
    assert set(report.feature) == set(MODEL_INPUTS)
    for feature, bins in report.groupby("feature"):
        edges = bins.upper_bound.values[1:-1]
        assert bins.bin.tolist() == list(range(-1, len(bins) - 1)) and len(bins) <= 256
        assert (np.diff(edges) > 0).all() and bins.upper_bound.iloc[
            [0, -1]
        ].isna().all()
        for cohort, loans in cohorts.items():
            bin_indices = np.where(
                loans[feature].isna(), 0, np.searchsorted(edges, loans[feature]) + 1
            )
            assert (
                bins[f"{cohort}_count"].tolist()
                == np.bincount(bin_indices, minlength=len(bins)).tolist()
            )
        non_null = cohorts["train"][feature].dropna()
        by_bin = non_null.groupby(np.searchsorted(edges, non_null))
        non_mode_counts = by_bin.size() - by_bin.agg(
            lambda values: values.value_counts().max()
        )
        assert non_mode_counts.max() <= len(non_null) / 255


def test_split_holds_out_about_one_percent_and_writes_validation_days(
    spark, medium_book, tmp_path
):
    loans = training_data.split_train_validation(
        spark, medium_book, str(tmp_path)
    ).toPandas()
    labels = (
        brute_force.load_model_inputs(medium_book, "train")
        .set_index("listing_id")
        .label
    )
    holdout = loans[loans.subset == "validation"].set_index("listing_id")
    assert loans.set_index("listing_id").label.to_dict() == labels.to_dict() and len(
        loans
    ) == len(labels)
    assert set(loans.subset) == {"train", "validation"}
    assert abs(len(holdout) - len(loans) / 100) <= 4 * np.sqrt(len(loans) / 100)
    validation_days = read_validation_days(spark, str(tmp_path)).toPandas()
    assert (
        validation_days.groupby("listing_id").size().to_dict()
        == holdout.grid_days.to_dict()
    )


def test_folds_are_balanced_shuffled_and_grouped_by_borrower(spark, medium_book):
    loans = (
        training_data.assign_folds(spark, medium_book)
        .toPandas()
        .sort_values("listing_id")
    )
    assert loans.listing_id.tolist() == sorted(
        brute_force.load_model_inputs(medium_book, "train").listing_id
    )
    folds_by_user = loans.groupby("user_id").group_fold
    assert folds_by_user.nunique().max() == 1
    for folds in (
        loans.plain_fold,
        folds_by_user.first(),
        *[stratum for _, stratum in loans.groupby("label").stratified_fold],
    ):
        sizes = np.bincount(folds, minlength=5)
        assert len(sizes) == 5 and np.ptp(sizes) <= 1
    for folds in (loans.plain_fold, loans.stratified_fold):
        assert np.bincount(np.diff(folds) % 5).max() < 0.25 * len(loans)


def test_approx_quartiles_are_within_one_percent_rank_error(spark, medium_book):
    query = f"""
        WITH {PROFILES_CTES} SELECT dimension, segment, due_date - repay_date AS gap, due_amt
        FROM user_repay_logs JOIN user_segments USING (user_id) WHERE {IS_REPAID}"""
    rows = (
        run_sql(medium_book, query).to_pandas().melt(["dimension", "segment"]).dropna()
    )
    groups = dict(list(rows.groupby(["dimension", "segment", "variable"]).value))
    for row in estimates.approx_segment_quantiles(spark, medium_book).collect():
        values = groups.pop(row[:3])
        assert row.n == len(values)
        for fraction, estimate in zip((0.25, 0.5, 0.75), row[4:]):
            assert (values < estimate).sum() <= (fraction + 0.01) * row.n + 1
            assert (values <= estimate).sum() >= (fraction - 0.01) * row.n - 1
    assert not groups


def test_approx_distinct_loan_counts_are_within_five_percent(spark, medium_book):
    query = """
        SELECT scope, scope_key, count(*) AS log_rows, count(DISTINCT listing_id) AS loans
        FROM (SELECT listing_id, unnest(['user', 'month', 'all']) AS scope,
                     unnest([CAST(user_id AS VARCHAR), strftime(due_date, '%Y-%m'), 'all']) AS scope_key
              FROM user_repay_logs) GROUP BY ALL"""
    actual = estimates.approx_distinct_loans(spark, medium_book).toPandas()
    merged = pd.merge(run_sql(medium_book, query).to_pandas(), actual, "outer")
    assert ((merged.loans_estimate - merged.loans).abs() <= 0.05 * merged.loans).all()


def test_approx_hot_tags_match_most_frequent_tags(spark, odd_book):
    query = f"SELECT unnest(list_distinct(string_split({TAG_TEXT}, '|'))) AS tag FROM user_taglist"
    counts = run_sql(odd_book, query).to_pandas().tag.value_counts()
    actual = estimates.approx_hot_tags(spark, odd_book).toPandas()
    actual = actual.sort_values(["rows_estimate", "tag"], ascending=[False, True])
    assert actual.tag_rank.tolist() == list(range(1, 101))
    assert (
        actual.rows_estimate.tolist()
        == counts[actual.tag].tolist()
        == counts.head(100).tolist()
    )
