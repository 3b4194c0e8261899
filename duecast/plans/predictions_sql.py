"""SQL equivalents of the plans in ``predictions``, scored by traversing the saved trees in SQL."""

from duecast.plans.common_sql import (
    LOANS_CTES,
    PROFILES_CTES,
    loan_days_cte,
    scoring_ctes,
)

PREDICT_CLASS_PROBABILITIES = f"""
WITH RECURSIVE {scoring_ctes("test", "day_a")}
SELECT listing_id, class_id, score AS raw_score, p AS probability,
       row_number() OVER (PARTITION BY listing_id ORDER BY round(score, 9) DESC, class_id) = 1 AS is_top
FROM chances"""

ENSEMBLE_REPAY_DATE = f"""
WITH RECURSIVE {scoring_ctes("test", "day_a", "day_b")},
picks AS (
  SELECT listing_id, first(class_id ORDER BY p DESC, class_id) AS predicted_class, max(p) AS probability,
         max(p) FILTER (class_id = 32) AS overdue_probability
  FROM ensemble GROUP BY listing_id)
SELECT picks.*,
       CASE WHEN predicted_class = 32 THEN NULL
            WHEN due_date - predicted_class <= auditing_date THEN auditing_date + 1
            ELSE due_date - predicted_class END AS predicted_date
FROM picks JOIN test_loans USING (listing_id)"""

PREDICT_LEAF_INDEXES = f"""
WITH RECURSIVE {scoring_ctes("test", "overdue")}
SELECT listing_id, list(CAST(replace(node, 'leaf', '') AS INT) ORDER BY iteration) AS leaves,
       round(sum(node_value), 9) AS raw_score
FROM reached GROUP BY listing_id"""

FORECAST_SUBMISSION = f"""
WITH RECURSIVE {scoring_ctes("test", "day_a", "day_b")},
amounts AS (
  SELECT listing_id, due_date - class_id AS repay_date, due_amt * p AS amount
  FROM test_loans JOIN ensemble USING (listing_id) WHERE class_id <= 31)
SELECT listing_id, repay_date, round(greatest(coalesce(amount, 0), 0), 4) AS repay_amt
FROM submission_sample LEFT JOIN amounts USING (listing_id, repay_date)"""

EXPECTED_TEST_CASH = f"""(
  WITH RECURSIVE {scoring_ctes("test", "day_a", "day_b")}, {loan_days_cte("test", with_deal_day=True)}
  SELECT listing_id, day AS repay_date, due_amt * coalesce(p, 0) AS amount
  FROM days LEFT JOIN ensemble USING (listing_id, class_id))"""

PORTFOLIO_DAILY_CASH = f"""
SELECT repay_date, count(*) AS open_loans, sum(amount) AS expected_amt,
       sum(sum(amount)) OVER (ORDER BY repay_date) AS running_amt
FROM {EXPECTED_TEST_CASH} GROUP BY repay_date"""

ROLL_FORECAST_FORWARD = f"""
WITH RECURSIVE {scoring_ctes("train", "day_a", "day_b")},
mornings AS (
  SELECT *, due_date - days_left AS as_of
  FROM (SELECT *, CAST(unnest(range(due_date - auditing_date)) AS INT) AS days_left FROM labelled)
  WHERE paid_on IS NULL OR paid_on >= due_date - days_left),
remaining AS (
  SELECT listing_id, as_of, sum(p) AS total
  FROM mornings JOIN ensemble USING (listing_id) WHERE class_id = 32 OR class_id <= days_left GROUP BY ALL),
days AS (
  SELECT *, due_date - days_early AS cash_date, CASE WHEN days_early <= 31 THEN days_early END AS class_id
  FROM (SELECT *, CAST(unnest(range(days_left + 1)) AS INT) AS days_early FROM mornings))
SELECT as_of, cash_date, count(*) AS open_loans, coalesce(sum(due_amt * p / nullif(total, 0)), 0) AS expected_amt,
       coalesce(sum(paid_amt) FILTER (paid_on = cash_date), 0) AS actual_amt
FROM days JOIN remaining USING (listing_id, as_of) LEFT JOIN ensemble USING (listing_id, class_id) GROUP BY ALL"""


def age_baseline_ctes(peer_filter: str) -> str:
    """Build the ``baseline`` CTE: ``days`` with the class frequency ``p`` among labelled loans matching ``peer_filter``.

    Frequencies are computed per age, falling back to the overall frequency for unseen ages.
    """
    return f"""
peers AS (SELECT age, label FROM labelled LEFT JOIN profiles USING (user_id) WHERE {peer_filter}),
by_age AS (
  SELECT age, label AS class_id, count(*) / sum(count(*)) OVER (PARTITION BY age) AS age_share
  FROM peers GROUP BY age, label),
overall AS (SELECT label AS class_id, count(*) / sum(count(*)) OVER () AS overall_share FROM peers GROUP BY label),
baseline AS (
  SELECT days.*, coalesce(CASE WHEN age IN (SELECT age FROM peers) THEN age_share ELSE overall_share END, 0) AS p
  FROM days LEFT JOIN profiles USING (user_id)
  LEFT JOIN by_age USING (age, class_id) LEFT JOIN overall USING (class_id))"""


BASELINE_DAILY_FORECAST = f"""
WITH {LOANS_CTES}, {PROFILES_CTES}, {loan_days_cte("test", with_deal_day=True)}, {age_baseline_ctes("true")}
SELECT listing_id, day AS repay_date, p AS probability, due_amt * p AS repay_amt FROM baseline"""
