"""Edge-case tests for column expressions. The malformed strings are synthetic."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from duecast.features.vectors import MissingFeaturesError, feature_vector
from duecast.functions import aggregates, arrays, packed, parsing, repayment
from duecast.sources.schemas import create_small_dataframe


def values(spark, rows, schema, column):
    return [
        row[0]
        for row in create_small_dataframe(spark, rows, schema).select(column).collect()
    ]


def test_strict_date_parses_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09\n",
        "0000-00-00",
        "\\N",
        "",
        None,
    ]
    assert (
        values(spark, [[t] for t in texts], "t string", parsing.strict_date("t"))
        == [date(2024, 2, 29)] + [None] * 8
    )


def test_strict_amount_parses_only_plain_decimals(spark):
    texts = ["-3.50", "007", "1e3", "+1", ".5", "5.", "NaN", "１", "1\n"]
    assert (
        values(spark, [[t] for t in texts], "t string", parsing.strict_amount("t"))
        == [-3.5, 7.0] + [None] * 7
    )


def test_late_and_very_early_payments_are_overdue(spark):
    repay_dates = [
        date(2023, 2, 1),
        date(2023, 1, 1),
        date(2022, 12, 31),
        date(2023, 2, 2),
        None,
    ]
    rows = [(date(2023, 2, 1), day) for day in repay_dates]
    assert values(
        spark, rows, "due_date date, repay_date date", repayment.repay_class()
    ) == [0, 31, 32, 32, 32]


@pytest.mark.parametrize(
    ("with_deal_day", "expected"),
    [(False, [[8], [10], [11], [11, 12]]), (True, [[8], [10], [10, 11], [10, 11, 12]])],
)
def test_cash_flow_dates_are_never_descending(spark, with_deal_day, expected):
    rows = [(date(2023, 1, 10), date(2023, 1, due_day)) for due_day in (8, 10, 11, 12)]
    actual = values(
        spark,
        rows,
        "auditing_date date, due_date date",
        repayment.cash_flow_dates(with_deal_day),
    )
    assert [[day.day for day in dates] for dates in actual] == expected


def test_day_probability_is_zero_outside_days_0_to_31(spark):
    rows = [
        ([float(index + 1) for index in range(33)], days)
        for days in (0, 31, 32, 33, -1, None)
    ]
    probability = repayment.day_probability("probs", col("days"))
    assert values(spark, rows, "probs array<double>, days int", probability) == [
        1.0,
        32.0,
        0.0,
        0.0,
        0.0,
        0.0,
    ]


def test_normalized_amounts_are_rounded_half_up_and_non_negative(spark):
    assert values(
        spark,
        [[0.00005], [-1.0], [None]],
        "x double",
        repayment.normalize_amount(col("x")),
    ) == [0.0001, 0.0, 0.0]


def test_class_to_repay_date_is_after_auditing_date(spark):
    rows = [(date(2023, 1, 10), date(2023, 1, 20), label) for label in (0, 10, 31, 32)]
    dates = values(
        spark,
        rows,
        "auditing_date date, due_date date, label int",
        repayment.class_to_repay_date("label"),
    )
    assert dates == [date(2023, 1, 20), date(2023, 1, 11), date(2023, 1, 11), None]


@pytest.mark.parametrize("fraction", [0.0, 0.25, 0.5, 1.0])
def test_sorted_quantile_interpolates_like_numpy(spark, fraction):
    samples = [[1, 2, 4, 8], [5], [-(2**31), 2**31 - 1]]
    actual = values(
        spark,
        [[sample] for sample in [*samples, []]],
        "x array<int>",
        arrays.sorted_quantile("x", fraction),
    )
    assert actual == [
        *[np.quantile(np.array(sample, float), fraction) for sample in samples],
        None,
    ]


def test_string_array_literal_preserves_arbitrary_strings(spark):
    texts = ["", "a'b\"c\\", "${x}", "\n", "新", "\U0001f600", "1", "null"]
    assert spark.range(1).select(
        arrays.string_array_literal(texts), arrays.string_array_literal([])
    ).first() == (texts, [])


def test_strict_mean_propagates_nulls(spark):
    assert values(spark, [[1], [None]], "x int", aggregates.strict_mean("x")) == [None]
    assert values(spark, [[1], [2]], "x int", aggregates.strict_mean("x")) == [1.5]


def test_most_and_least_frequent_skip_nulls_and_break_ties_by_smallest_value(spark):
    df = create_small_dataframe(
        spark, [(3, 5), (1, 5), (None, 9), (8, 2), (7, 2), (None, 1)], "x int, n bigint"
    )
    assert df.select(
        aggregates.most_frequent("x", "n"), aggregates.least_frequent("x", "n")
    ).first() == (1, 7)


def test_parses_packed_date_ranges_and_counts(spark):
    min_date, max_date = packed.parse_date_range(lit("20230301:20211231:20230102"))
    row = (
        spark.range(1)
        .select(min_date, max_date, packed.parse_counts(lit("-1:9+2:10")))
        .first()
    )
    assert row == (date(2021, 12, 31), date(2023, 3, 1), {"-1": 9, "2": 10})


def test_feature_vector_resolves_columns_and_indicators(spark):
    df = create_small_dataframe(
        spark,
        [(3, None, ["id_province_P01"])],
        "age int, `a.b` double, indicators array<string>",
    )
    feature_names = ["id_province_p01", "age", "id_province_P01", "a.b"]
    assert df.select(feature_vector(df, feature_names)).first()[0] == [
        0.0,
        3.0,
        1.0,
        None,
    ]


@pytest.mark.parametrize("name", ["rate", "AGE", "note", "age_repay_ratio"])
def test_feature_vector_rejects_missing_or_string_features(spark, name):
    with pytest.raises(MissingFeaturesError, match=name):
        feature_vector(
            create_small_dataframe(
                spark, [], "age int, note string, indicators array<string>"
            ),
            ["age", name],
        )
