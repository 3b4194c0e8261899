"""Test operators against brute-force references on skewed data, where one hot key has a third of the rows."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    spark_partition_id,
    struct,
    when,
)

from duecast.features.repayments import aggregate_repay_history
from duecast.operators import metrics, sketches
from duecast.operators.encoding import CategoryEncoder
from duecast.operators.joins import HotKeyStats, Lookup, salted_join
from duecast.operators.quality import profile_feature_nulls
from duecast.operators.quantiles import aggregate_with_quantiles
from duecast.operators.running import (
    with_row_numbers,
    with_running_totals,
    slice_by_range,
)
from duecast.plans.predictions import predict_contributions
from duecast.sources.book import LoanBook
from duecast.sources.schemas import create_small_dataframe
from tests import brute_force
from tests.comparing import assert_same_rows

ROWS, HOT = 3000, 7


@pytest.fixture(scope="module")
def facts() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    keys = np.where(np.arange(ROWS) % 3 == 0, HOT, rng.integers(0, 200, ROWS))
    amounts = np.where(rng.random(ROWS) < 0.1, np.nan, rng.normal(size=ROWS).round(2))
    return pd.DataFrame(
        {
            "id": np.arange(ROWS),
            "key": keys,
            "x": amounts,
            "n": rng.integers(0, 5, ROWS),
        }
    )


@pytest.fixture
def frame(at_scale, facts):
    rows = facts.astype(object).where(facts.notna(), None).values.tolist()
    return create_small_dataframe(
        at_scale, rows, "id bigint, key bigint, x double, n int"
    )


def test_probe_detects_only_the_hot_key(frame):
    [size] = HotKeyStats.probe(frame, ["key"], 300).sizes.values()
    assert size == pytest.approx(ROWS / 3, rel=0.2)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, frame, how):
    right_df = spark.range(0, 150).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    assert_same_rows(
        salted_join(frame, right_df, ["key"], how, hot_rows=300),
        frame.join(right_df, "key", how),
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(at_scale):
    duplicates_df = at_scale.range(0, 60_000, numPartitions=64).select(
        when(col("id") % 3 > 0, HOT).alias("key")
    )
    right_df = create_small_dataframe(
        at_scale, [(HOT, "hot"), (None, "null")], "key bigint, name string"
    )
    joined_df = salted_join(duplicates_df, right_df, ["key"], null_safe=True)
    sizes = (
        joined_df.groupBy(spark_partition_id().alias("task"), "name").count().toPandas()
    )
    assert sizes.groupby("name")["count"].sum().to_dict() == {
        "hot": 40_000,
        "null": 20_000,
    }
    assert sizes[sizes.name == "hot"]["count"].max() < 24_000


def test_salted_join_rejects_full_outer_join(frame):
    with pytest.raises(ValueError, match="full"):
        salted_join(frame, frame, ["key"], "full")


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1 << 20, True), (100, False)])
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, frame, limit, is_broadcast
):
    lookup_df = spark.range(0, 150).select(
        col("id").alias("key"), col("id").cast("string").alias("name")
    )
    joined_df = Lookup.of(lookup_df, limit).attach_to(frame, ["key"])
    assert_same_rows(joined_df, frame.join(lookup_df, "key", "left"))
    assert (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_running_totals_carry_across_slices(frame, facts):
    sliced_df = slice_by_range(frame, ["key", "id"])
    assert sliced_df.where(col("key") == HOT).select("_slice").distinct().count() > 1
    actual = (
        with_running_totals(sliced_df, ["key"], ["id"], ["n"])
        .toPandas()
        .sort_values("id")
    )
    assert actual.n_running.tolist() == facts.groupby("key").n.cumsum().tolist()
    assert actual.n_total.tolist() == facts.groupby("key").n.transform("sum").tolist()
    numbered = (
        with_row_numbers(sliced_df, [], ["key", "id"], "position")
        .toPandas()
        .sort_values(["key", "id"])
    )
    assert numbered.position.tolist() == list(range(ROWS))


@pytest.mark.parametrize("hot_rows", [10**6, 300, 1])
def test_quantiles_are_exact_for_any_hot_key_threshold(
    frame, facts, monkeypatch, hot_rows
):
    monkeypatch.setattr("duecast.operators.joins.MAX_HOT_KEYS", 5)
    hot_keys = HotKeyStats.probe(frame, ["key"], hot_rows)
    actual = aggregate_with_quantiles(
        frame, "key", ["x", "n"], [count("x").alias("known")], hot=hot_keys
    )
    actual = actual.toPandas().set_index("key").sort_index()
    assert actual.known.tolist() == facts.groupby("key").x.count().tolist()
    for measure in ("x", "n"):
        for percentile in (25, 50, 75):
            expected = facts.groupby("key")[measure].quantile(percentile / 100)
            np.testing.assert_allclose(
                actual[f"{measure}_{percentile}"], expected, atol=1e-12
            )


def test_repay_history_is_unchanged_by_hot_key_handling(at_scale, odd_book):
    instalments = LoanBook(at_scale, odd_book).instalments
    hot_keys = HotKeyStats.probe(instalments, ["user_id"], 2)
    assert_same_rows(
        aggregate_repay_history(instalments, hot=hot_keys),
        aggregate_repay_history(instalments),
    )


def test_reloaded_category_encoder_encodes_new_rows(spark, tmp_path):
    CategoryEncoder.learn(
        create_small_dataframe(spark, [["b"], ["B"], [None], ["b"]], "city string"),
        ["city"],
        f"{tmp_path}/codes",
    )
    new_df = create_small_dataframe(spark, [["b"], ["B"], ["c"], [None]], "city string")
    encoded_df = CategoryEncoder.load(spark, f"{tmp_path}/codes").encode(
        new_df, ["city"]
    )
    assert dict(encoded_df.collect()) == {"B": 0, "b": 1, "c": None, None: None}


def test_scoring_prunes_scans_and_columns_and_evaluates_udf_once(spark, odd_book):
    plan = (
        predict_contributions(spark, odd_book)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "struct<user_id:bigint,due_date:date,repay_date:date>" in plan
    assert (
        "insertdate" not in plan
        and plan.count("FileScan") == 3
        and plan.count("ArrowEvalPython") == 1
    )


def test_auc_matches_pairwise_reference(frame, facts):
    non_null = facts.dropna()
    labeled_df = frame.dropna().withColumns(
        {"y": (col("n") > 2).cast("int"), "hot": col("key") == HOT}
    )
    actual = {
        row.hot: row.auc for row in metrics.auc(labeled_df, "x", "y", ["hot"]).collect()
    }
    expected = {
        is_hot: brute_force.auc(group.x, group.n > 2)
        for is_hot, group in non_null.groupby(non_null.key == HOT)
    }
    assert actual == pytest.approx(expected)
    assert metrics.auc(labeled_df.where("y = 1"), "x", "y").first().auc is None


def test_early_stopping_ignores_ties_and_improvements_after_stop(spark):
    curves = {"stalls": [3, 2, 2, 9, 1], "falls": [3, 2, 1], "ends": [1, 2, 3]}
    rows = [
        (name, index + 1, float(loss))
        for name, losses in curves.items()
        for index, loss in enumerate(losses)
    ]
    history_df = create_small_dataframe(
        spark, rows, "name string, iteration int, loss double"
    )
    points = sorted(
        metrics.find_early_stopping_points(history_df, "name", "loss", 2).collect()
    )
    assert points == [
        ("ends", 1, 1, 3, 3, True),
        ("falls", 3, 1, 3, 3, False),
        ("stalls", 2, 2, 9, 4, True),
    ]


def test_frequent_items_stay_within_error_bound_when_sketch_is_full(at_scale):
    item = when(col("id") % 2 == 0, col("id") % 20).otherwise(col("id")).cast("string")
    items_df = at_scale.range(100_000).select(item.alias("item"))
    actual = sketches.find_frequent_items(items_df, "item", k=10, error=0.01).collect()
    assert {row.item for row in actual} == {str(even) for even in range(0, 20, 2)}
    assert all(abs(row.estimate - 5000) <= 1000 for row in actual)


def test_null_profile_includes_empty_cohorts(spark):
    profile = profile_feature_nulls(
        create_small_dataframe(spark, [("a", None)], "cohort string, x double"),
        ["a", "b"],
        ["x"],
    )
    assert sorted(profile.collect()) == [
        ("a", "x", 1, 1, False, None, None),
        ("b", "x", 0, 0, True, None, None),
    ]


def test_salted_join_supports_map_columns_and_struct_keys(frame):
    nested_df = frame.select(
        "id",
        struct("key", lit(0).alias("zero")).alias("pair"),
        create_map("n", "x").alias("m"),
    )
    joined_df = salted_join(
        nested_df, nested_df.select("pair").distinct(), ["pair"], "inner", hot_rows=300
    )
    assert sorted(row.id for row in joined_df.collect()) == list(range(ROWS))
