"""Reference SQL for the exact split search in ``fitting``."""

from duecast.plans.common_sql import MODEL_INPUTS_CTES

BEST_SPLIT_PER_FEATURE = f"""
WITH {MODEL_INPUTS_CTES},
levels AS (
  SELECT feature, x, count(*) AS n, count(*) FILTER (label = 32) AS y
  FROM input_values WHERE cohort = 'train' GROUP BY feature, x),
sides AS (
  SELECT feature, x AS threshold, nulls_left, sum(y) OVER whole / sum(n) OVER whole AS p,
         CAST(sum(n) OVER so_far AS BIGINT) AS left_loans, sum(y) OVER so_far AS left_y,
         CAST(sum(n) OVER whole - left_loans AS BIGINT) AS right_loans, sum(y) OVER whole - left_y AS right_y
  FROM (SELECT *, unnest([false, true]) AS nulls_left FROM levels)
  WINDOW whole AS (PARTITION BY feature, nulls_left),
         so_far AS (PARTITION BY feature, nulls_left ORDER BY (x IS NULL) <> nulls_left, x)),
candidates AS (
  SELECT feature, threshold, nulls_left,
         (pow(left_loans * p - left_y, 2) / left_loans + pow(right_loans * p - right_y, 2) / right_loans)
           / (p * (1 - p)) AS gain,
         left_loans, right_loans
  FROM sides
  WHERE threshold IS NOT NULL AND least(left_loans, right_loans) >= 20
    AND least(left_loans, right_loans) * p * (1 - p) >= 0.001
  QUALIFY gain >= max(gain) OVER (PARTITION BY feature) * (1 - 1e-9))
SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold, nulls_left) = 1"""
