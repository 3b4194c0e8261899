"""Reference SQL for the plans in ``evaluation``. The queries traverse the saved trees directly."""

from duecast.plans.common_sql import loan_days_cte, scoring_ctes
from duecast.plans.predictions_sql import age_baseline_ctes

_IS_LATER_DEAL = "auditing_date >= DATE '2023-11-01'"
_DEAL_MONTH = "CAST(date_trunc('month', auditing_date) AS DATE)"


def _forecast_vs_actual_ctes(forecast_names_sql: str, loan_filter: str = "true") -> str:
    """Build CTEs that join ``expected`` (forecast, listing_id, day, amount) to actual payments and aggregate the errors."""
    return f"""
paid AS (SELECT unnest([{forecast_names_sql}]) AS forecast, listing_id, paid_on AS day, paid_amt AS actual
         FROM labelled WHERE paid_on IS NOT NULL),
compared AS (
  SELECT forecast, listing_id, auditing_date, CAST(due_date - auditing_date AS INT) AS window_days, day,
         coalesce(amount, 0) AS expected_amt, coalesce(actual, 0) AS actual_amt, expected_amt - actual_amt AS miss
  FROM expected FULL JOIN paid USING (forecast, listing_id, day) JOIN labelled USING (listing_id) WHERE {loan_filter}),
by_loan AS (
  SELECT forecast, listing_id, window_days, sum(expected_amt) AS forecast_amt, sum(miss * miss) AS squared_error,
         CASE WHEN window_days > 0 THEN squared_error / window_days END AS loan_mse
  FROM compared GROUP BY forecast, listing_id, window_days),
totals AS (
  SELECT * FROM (SELECT forecast, count(loan_mse) AS loans, avg(loan_mse) AS listing_mse FROM by_loan GROUP BY forecast)
  JOIN (SELECT forecast, sqrt(avg(miss * miss)) AS daily_rmse FROM compared GROUP BY forecast) USING (forecast)
  JOIN (SELECT forecast, sqrt(avg(miss * miss)) AS portfolio_rmse
        FROM (SELECT forecast, sum(miss) AS miss FROM compared GROUP BY forecast, day) GROUP BY forecast)
  USING (forecast))"""


_MODEL_FORECAST_CTES = f"""{scoring_ctes("train", "day_a", "day_b")}, {loan_days_cte("train", with_deal_day=False)},
forecasts AS (
  SELECT model_name AS forecast, listing_id, class_id, p FROM chances UNION ALL SELECT 'ensemble', * FROM ensemble),
by_models AS (
  SELECT forecast, listing_id, day, due_amt * p AS amount
  FROM (SELECT *, unnest(['day_a', 'day_b', 'ensemble']) AS forecast FROM days)
  LEFT JOIN forecasts USING (forecast, listing_id, class_id))"""

_COMPARISON_CTES = f"""{_MODEL_FORECAST_CTES}, expected AS (FROM by_models), {_forecast_vs_actual_ctes("'day_a', 'day_b', 'ensemble'")}"""

SCORE_FORECAST_BY_LOAN = f"""
WITH RECURSIVE {_COMPARISON_CTES} SELECT * EXCLUDE (forecast) FROM by_loan WHERE forecast = 'ensemble'"""

SCORE_FORECAST_OVERALL = (
    f"WITH RECURSIVE {_COMPARISON_CTES} SELECT * EXCLUDE (loans) FROM totals"
)

SCORE_BASELINE_FORECAST = f"""
WITH RECURSIVE {_MODEL_FORECAST_CTES}, {age_baseline_ctes(f"NOT {_IS_LATER_DEAL}")},
expected AS (FROM by_models UNION ALL SELECT 'baseline', listing_id, day, due_amt * p FROM baseline),
{_forecast_vs_actual_ctes("'baseline', 'day_a', 'day_b', 'ensemble'", _IS_LATER_DEAL)}
FROM totals"""

PORTFOLIO_BACKTEST = f"""
WITH RECURSIVE {_COMPARISON_CTES}
SELECT {_DEAL_MONTH} AS deal_month, day AS repay_date, sum(expected_amt) AS expected_amt,
       sum(actual_amt) AS actual_amt, sum(miss) AS error_amt
FROM compared WHERE forecast = 'ensemble' GROUP BY ALL"""


def _overdue_auc_ctes(group_expr: str) -> str:
    """Build the overdue model's ``outcomes`` and ``aucs`` CTEs, computing AUC per group with the rank-sum formula."""
    return f"""
outcomes AS (
  SELECT {group_expr} AS deal_month, due_amt, CAST(label = 32 AS INT) AS y, p, round(score, 9) AS score
  FROM chances JOIN labelled USING (listing_id) WHERE model_name = 'overdue'),
aucs AS (
  SELECT deal_month, count(*) AS loans, count(*) FILTER (y = 1) AS overdue_loans,
         (sum(y * place) - overdue_loans * (overdue_loans + 1) / 2)
           / nullif(overdue_loans * (count(*) - overdue_loans), 0) AS auc,
         sum(due_amt * abs(p - y)) / nullif(sum(due_amt), 0) AS amount_error
  FROM (SELECT *, rank() OVER (PARTITION BY deal_month ORDER BY score)
                  + (count(*) OVER (PARTITION BY deal_month, score) - 1) / 2 AS place FROM outcomes)
  GROUP BY deal_month)"""


EVALUATE_SAVED_MODELS = f"""
WITH RECURSIVE {scoring_ctes("train", "day_a", "day_b", "overdue", "days_early")}, {_overdue_auc_ctes("0")},
picks AS (
  SELECT model_name, listing_id, max(p) FILTER (class_id = label) AS true_p,
         first(class_id <> label ORDER BY p DESC, class_id) AS is_wrong
  FROM chances JOIN labelled USING (listing_id) WHERE model_name IN ('day_a', 'day_b') GROUP BY ALL),
measured(model_name, metric, metric_value, loans) AS (
  SELECT model_name, 'multi_logloss', avg(-ln(greatest(true_p, 1e-15))), count(*) FROM picks GROUP BY model_name
  UNION ALL SELECT model_name, 'multi_error', avg(CAST(is_wrong AS INT)), count(*) FROM picks GROUP BY model_name
  UNION ALL SELECT 'overdue', 'binary_logloss', avg(-ln(greatest(if(y = 1, p, 1 - p), 1e-15))), count(*) FROM outcomes
  UNION ALL SELECT 'overdue', 'binary_error', avg(CAST((p > 0.5) <> (y = 1) AS INT)), count(*) FROM outcomes
  UNION ALL SELECT 'overdue', 'auc', auc, loans FROM aucs
  UNION ALL SELECT 'days_early', 'l2', avg(pow(score - label, 2)), count(*)
            FROM scores JOIN labelled USING (listing_id) WHERE model_name = 'days_early' AND label < 32)
SELECT model_name, metric, metric_value, metric = 'auc' AS higher_better, loans FROM measured"""

OVERDUE_AUC_BY_MONTH = f"WITH RECURSIVE {scoring_ctes('train', 'overdue')}, {_overdue_auc_ctes(_DEAL_MONTH)} SELECT * FROM aucs"

RANKING_METRICS = f"""
WITH RECURSIVE {scoring_ctes("train", "days_early")},
graded AS (
  SELECT auditing_date, listing_id, round(score, 9) AS score,
         CASE label WHEN 32 THEN 0 WHEN 0 THEN 1 ELSE 2 END AS grade
  FROM scores JOIN labelled USING (listing_id)),
placed AS (
  SELECT *, row_number() OVER by_score AS place, count(*) FILTER (grade > 0) OVER by_score AS hits,
         row_number() OVER (PARTITION BY auditing_date ORDER BY grade DESC) AS best_place
  FROM graded WINDOW by_score AS (PARTITION BY auditing_date ORDER BY score DESC, listing_id))
SELECT auditing_date, k, count(*) AS loans,
       if(max(grade) = 0, 1, sum((pow(2, grade) - 1) / log2(place + 1)) FILTER (place <= k)
          / sum((pow(2, grade) - 1) / log2(best_place + 1)) FILTER (best_place <= k)) AS ndcg,
       if(max(grade) = 0, 1, coalesce(sum(hits / place) FILTER (place <= k AND grade > 0), 0)
          / least(k, count(*) FILTER (grade > 0))) AS average_precision
FROM (SELECT *, unnest([1, 5, 10]) AS k FROM placed) GROUP BY auditing_date, k"""


def _staged_loss_ctes(*model_names: str) -> str:
    """Build CTEs ending in ``losses``, which holds each labelled loan's loss after every stored iteration."""
    return f"""{scoring_ctes("train", *model_names, used_only=False)},
staged AS (
  SELECT listing_id, model_name, iteration, class_id,
         sum(node_value) OVER (PARTITION BY listing_id, model_name, class_id ORDER BY iteration) AS score
  FROM reached),
losses AS (
  SELECT model_name, iteration, auditing_date,
         CASE model_name
           WHEN 'days_early' THEN if(label < 32, pow(max(score) - label, 2), NULL)
           WHEN 'overdue' THEN -ln(greatest(1 / (1 + exp(if(label = 32, -1, 1) * max(score))), 1e-15))
           ELSE -ln(greatest(sum(exp(score)) FILTER (class_id = label) / sum(exp(score)), 1e-15)) END AS loss
  FROM staged JOIN labelled USING (listing_id) GROUP BY model_name, iteration, listing_id, auditing_date, label)"""


METRIC_HISTORY = f"""
WITH RECURSIVE {_staged_loss_ctes("day_a", "day_b", "overdue")}
SELECT model_name, if({_IS_LATER_DEAL}, 'later', 'earlier') AS dataset, iteration, count(*) AS loans, avg(loss) AS log_loss
FROM losses GROUP BY ALL"""

LEARNING_CURVE_RANGES = f"""
SELECT model_name, dataset, first(iteration ORDER BY log_loss, iteration) AS best_iteration,
       min(log_loss) AS lowest_loss, max(log_loss) AS highest_loss, last(log_loss ORDER BY iteration) AS last_loss
FROM ({METRIC_HISTORY}) GROUP BY model_name, dataset"""

EARLY_STOPPING_POINT = f"""
WITH RECURSIVE {_staged_loss_ctes("day_a", "day_b", "overdue", "days_early")},
curves AS MATERIALIZED (SELECT model_name, iteration, avg(loss) AS loss FROM losses GROUP BY ALL),
run(model_name, best_round, best_loss, worst_loss, stop_round) AS (
  SELECT model_name, iteration, loss, loss, iteration FROM curves WHERE iteration = 1
  UNION ALL
  SELECT model_name, if(loss < best_loss, iteration, best_round), least(loss, best_loss), greatest(loss, worst_loss),
         iteration
  FROM run JOIN curves USING (model_name) WHERE iteration = stop_round + 1 AND stop_round - best_round < 10)
SELECT *, stop_round - best_round = 10 AS stopped_early FROM run
QUALIFY stop_round = max(stop_round) OVER (PARTITION BY model_name)"""

MONTHLY_FOLD_HISTORY = f"""
WITH RECURSIVE {_staged_loss_ctes("overdue")},
summary AS (
  SELECT iteration, CAST(count(*) AS INT) AS folds, avg(loss) AS loss_mean, stddev_pop(loss) AS loss_std
  FROM (SELECT iteration, {_DEAL_MONTH}, avg(loss) AS loss FROM losses GROUP BY ALL) GROUP BY iteration)
SELECT * FROM summary WHERE iteration <= (SELECT first(iteration ORDER BY loss_mean, iteration) FROM summary)"""

GRADIENT_HISTOGRAMS = f"""
WITH RECURSIVE {scoring_ctes("train", "day_a")},
cuts AS (SELECT feature, list(DISTINCT threshold) AS edges FROM nodes WHERE model_name = 'day_a' AND used GROUP BY ALL),
binned AS (
  SELECT listing_id, label, feature,
         CAST(if(x IS NULL, -1, coalesce(len(list_filter(edges, lambda edge: edge < x)), 0)) AS INT) AS bin
  FROM input_values LEFT JOIN cuts USING (feature) WHERE cohort = 'train')
SELECT class_id, feature, bin, count(*) AS loans, sum(p - CAST(class_id = label AS INT)) AS gradient_sum,
       sum(p * (1 - p)) AS hessian_sum
FROM binned JOIN chances USING (listing_id) GROUP BY ALL"""
