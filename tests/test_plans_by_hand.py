"""Test plans against hand-computed results on a four-loan dataset."""

from __future__ import annotations

import json
from datetime import date, datetime

import pyarrow as pa
import pytest

from duecast.functions.repayment import UNPAID_SENTINEL_DATE
from duecast.plans import borrowers, evaluation, point_in_time, predictions, tables
from duecast.sources.deliveries import CSV_HEADER
from tests.comparing import assert_same_rows
from tests.small_books import write_book


def day(month: int, day_of_month: int) -> date:
    return date(2023, month, day_of_month)


def make_equal_probability_trees(
    model_name: str, classes: tuple[int, int], first_id: int
) -> list[tuple]:
    """Build the tree rows of a model that always predicts probability 0.5 for each of the two ``classes``."""
    leaves = [
        {
            "leaf_index": 0,
            "leaf_value": 0 if label in classes else -1000,
            "leaf_count": 1,
        }
        for label in range(33)
    ]
    return [
        (first_id + label, model_name, 1, label, 1.0, json.dumps(leaf))
        for label, leaf in enumerate(leaves)
    ]


BOOK = {
    "train_loans": [
        (1, 1, day(3, 10), day(3, 12), 100.0, "2023-03-11", "100"),
        (2, 1, day(4, 10), day(4, 12), 100.0, "\\N", "\\N"),
        (3, 3, day(11, 1), day(11, 3), 40.0, "2023-11-03", "40"),
        (4, 4, day(11, 1), day(11, 1), 10.0),
    ],
    "user_repay_logs": [
        (1, 90, 1, day(3, 1), 10.0, day(2, 25)),
        (1, 90, 2, day(3, 5), 20.0, day(3, 10)),
        (1, 90, 3, day(3, 10), 70.0, UNPAID_SENTINEL_DATE),
        (1, 90, 3, day(3, 10), 70.0, UNPAID_SENTINEL_DATE),
        (2, 91, 1, day(2, 1), 5.0, day(1, 22)),
        (3, 92, 1, day(10, 1), 8.0, None),
    ],
    "user_behavior_logs": [
        (1, datetime(2023, 3, 9, 23, 59, 59), 1),
        (1, datetime(2023, 3, 10), 2),
        (1, None, 1),
        (1, datetime(2023, 1, 1), None),
    ],
    "user_info": [
        (user, "女", age, None, None, None, day(1, 1))
        for user, age in [(1, 30), (2, 30), (3, 40), (4, 50)]
    ],
    "user_taglist": [
        (1, "old", day(2, 1)),
        (1, "a|b|a", day(3, 1)),
        (2, "a", day(1, 1)),
        (3, "b|c", day(1, 1)),
        (4, None, day(1, 1)),
    ],
    "repay_log_lines": [
        (1, "f", CSV_HEADER),
        (3, "f", "1,90,3,2023-03-10,71,2023-04-03,71"),
        (2, "f", "1,90,3,2023-03-10,72,2023-04-02,72"),
        (4, "f", "2,91,2,2023-03-01,6,,"),
        (5, "f", "3,92,1,2023-02-30,9,,"),
    ],
    "saved_models": [
        (name, "multiclass", 33, None, ["due_amt"]) for name in ("day_a", "day_b")
    ],
    "saved_trees": [
        *make_equal_probability_trees("day_a", (0, 1), 0),
        *make_equal_probability_trees("day_b", (0, 32), 100),
    ],
}

EXPECTED = {
    # As of the first auditing date, the third instalment is not yet due and the second's payment is not yet visible.
    point_in_time.as_of_repay_features: (
        "listing_id user_repay_count user_repay_ratio user_repay_gap_mean user_repay_amt_max user_repay_freq",
        [
            (1, 2, 1 / 2, 4, 20, 2 / 4),
            (2, 4, 2 / 4, 4, 70, 4 / 9),
            (3, 1, 1, None, 8, None),
            (4, 0, *[None] * 4),
        ],
    ),
    point_in_time.as_of_behavior_counts: (
        "listing_id user_beha_count user_beha_1_count user_beha_2_count user_beha_3_count",
        [(1, 2, 1, 0, 0), (2, 3, 1, 1, 0), (3, 0, 0, 0, 0), (4, 0, 0, 0, 0)],
    ),
    point_in_time.as_of_segment_rates: (
        "listing_id gender_repay_ratio age_repay_ratio id_province_repay_ratio",
        [
            (1, 2 / 3, 2 / 3, None),
            (2, 3 / 5, 3 / 5, None),
            (3, 4 / 6, 1, None),
            (4, 4 / 6, None, None),
        ],
    ),
    point_in_time.as_of_tag_rates: (
        "cutoff tag holders tag_ratio",
        [
            *[(day(3, 1), tag, 1, 0) for tag in ("old", "b", "c", "NULL")],
            *[
                (day(4, 1), *row)
                for row in [("a", 1, 0.5), ("b", 2, 0.25), ("c", 1, 0), ("NULL", 1, 0)]
            ],
            *[
                (day(11, 1), *row)
                for row in [("a", 1, 0.5), ("b", 2, 0.75), ("c", 1, 1), ("NULL", 1, 0)]
            ],
        ],
    ),
    # Age 30 paid 4, -5 and 10 days early. Age 40 has one payment with a null repay_date; age 50 has no payments.
    borrowers.age_features: (
        "age age_repay_gap_mean age_repay_gap_25 age_repay_gap_mode age_mean_gap_rank age_repay_ratio age_ratio_rank",
        [
            (30, 3, -0.5, -5, 1, 3 / 5, 3),
            (40, None, None, None, 2, 1, 2),
            (50, None, None, None, 3, None, 1),
        ],
    ),
    borrowers.tag_repay_rates: (
        "tag holders tag_ratio",
        [("a", 1, 0.5), ("b", 2, 0.75), ("c", 1, 1), ("NULL", 1, 0)],
    ),
    borrowers.tag_rate_features: (
        "user_id tag_ratio_mean tag_ratio_max tag_ratio_min tag_ratio_50",
        [(1, 1.75 / 3, 0.75, 0.5, 0.5), (3, 0.875, 1, 0.75, 0.875), (4, 0, 0, 0, 0)],
    ),
    borrowers.hot_and_cold_tags: (
        "kind tag_rank tag",
        [
            *[
                ("hot", *ranked_tag)
                for ranked_tag in enumerate(["b", "NULL", "a", "c"], start=1)
            ],
            *[
                ("cold", *ranked_tag)
                for ranked_tag in enumerate(["NULL", "a", "c", "b"], start=1)
            ],
        ],
    ),
    tables.merge_repay_log_deliveries: (
        "listing_id order_id due_amt outcome",
        [
            *[
                (*row, "kept")
                for row in [(90, 1, 10), (90, 2, 20), (91, 1, 5), (92, 1, 8)]
            ],
            *[(90, 3, 71, "updated"), (91, 2, 6, "inserted")],
        ],
    ),
    # The ensemble forecasts 50% of the amount due on the due date and 25% on the day before.
    evaluation.score_forecast_by_loan: (
        "listing_id window_days forecast_amt squared_error loan_mse",
        [
            (1, 2, 75, 75**2 + 50**2, 4062.5),
            (2, 2, 75, 25**2 + 50**2, 1562.5),
            (3, 2, 30, 10**2 + 20**2, 250),
            (4, 0, 5, 5**2, None),
        ],
    ),
    # Ensemble probabilities: 0.5 for the due date, 0.25 for the day before and 0.25 for the overdue class.
    predictions.roll_forecast_forward: (
        "as_of cash_date open_loans expected_amt actual_amt",
        [
            (day(3, 11), day(3, 11), 1, 25.0, 100.0),
            (day(3, 11), day(3, 12), 1, 50.0, 0.0),
            (day(4, 11), day(4, 11), 1, 25.0, 0.0),
            (day(4, 11), day(4, 12), 1, 50.0, 0.0),
            (day(4, 12), day(4, 12), 1, 100 * 2 / 3, 0.0),
            (day(11, 2), day(11, 2), 1, 10.0, 0.0),
            (day(11, 2), day(11, 3), 1, 20.0, 40.0),
            (day(11, 3), day(11, 3), 1, 40 * 2 / 3, 40.0),
        ],
    ),
    # Loan 3 is the only held-out loan with a non-empty window. Half of the earlier loans were paid one day early.
    evaluation.score_baseline_forecast: (
        "forecast loans listing_mse",
        [
            ("baseline", 1, (20**2 + 40**2) / 2),
            ("day_a", 1, 400),
            ("day_b", 1, 200),
            ("ensemble", 1, 250),
        ],
    ),
}


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    return write_book(tmp_path_factory.mktemp("by_hand"), **BOOK)


@pytest.mark.parametrize(
    ("columns", "rows"),
    [
        pytest.param(*expected, id=plan.__name__, marks=pytest.mark.runs(plan=plan))
        for plan, expected in EXPECTED.items()
    ],
)
def test_plan_matches_hand_computed_result(run, columns, rows):
    assert_same_rows(
        run.rows.select(columns.split()), pa.table(list(zip(*rows)), columns.split())
    )
