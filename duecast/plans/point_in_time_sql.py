"""Reference SQL for the plans in ``point_in_time``, using plain range joins."""

from duecast.plans.common_sql import LOANS_CTES, PROFILES_CTES, TAG_TEXT


def _repaid_before_sql(cutoff_col: str) -> str:
    return f"CAST(log.repay_date IS NULL OR (log.repay_date < {cutoff_col} AND log.repay_date <> DATE '2200-01-01') AS INT)"


AS_OF_REPAY_FEATURES = f"""
WITH {LOANS_CTES}
SELECT cohort, loans.listing_id, count(log.user_id) AS user_repay_count,
       avg({_repaid_before_sql("auditing_date")}) FILTER (log.user_id IS NOT NULL) AS user_repay_ratio,
       avg(log.due_date - repay_date) FILTER (log.due_date > repay_date) AS user_repay_gap_mean,
       max(log.due_amt) AS user_repay_amt_max,
       count(log.user_id) / nullif(max(log.due_date) - min(log.due_date), 0) AS user_repay_freq
FROM loans LEFT JOIN user_repay_logs log ON log.user_id = loans.user_id AND log.due_date < auditing_date
GROUP BY cohort, loans.listing_id"""

AS_OF_BEHAVIOR_COUNTS = f"""
WITH {LOANS_CTES}
SELECT cohort, listing_id, count(log.user_id) AS user_beha_count,
       count(*) FILTER (behavior_type = 1) AS user_beha_1_count,
       count(*) FILTER (behavior_type = 2) AS user_beha_2_count,
       count(*) FILTER (behavior_type = 3) AS user_beha_3_count
FROM loans LEFT JOIN user_behavior_logs log
  ON log.user_id = loans.user_id AND behavior_time < CAST(auditing_date AS TIMESTAMP)
GROUP BY cohort, listing_id"""

AS_OF_SEGMENT_RATES = f"""
WITH {PROFILES_CTES},
deals AS (
  SELECT listing_id, auditing_date, dimension, segment FROM train_loans LEFT JOIN user_segments USING (user_id)),
rates AS (
  SELECT dimension, segment, auditing_date, avg({_repaid_before_sql("auditing_date")}) AS ratio
  FROM (SELECT DISTINCT dimension, segment, auditing_date FROM deals)
  JOIN (SELECT * FROM user_repay_logs JOIN user_segments USING (user_id)) log USING (dimension, segment)
  WHERE due_date < auditing_date GROUP BY ALL)
SELECT listing_id,
       max(ratio) FILTER (dimension = 'gender') AS gender_repay_ratio,
       max(ratio) FILTER (dimension = 'age') AS age_repay_ratio,
       max(ratio) FILTER (dimension = 'id_province') AS id_province_repay_ratio,
       max(ratio) FILTER (dimension = 'cell_province') AS cell_province_repay_ratio
FROM deals LEFT JOIN rates USING (dimension, segment, auditing_date) GROUP BY listing_id"""

AS_OF_TAG_RATES = f"""
WITH asked AS (
  SELECT user_id,
         unnest((SELECT list(DISTINCT CAST(date_trunc('month', auditing_date) AS DATE)) FROM train_loans)) AS cutoff
  FROM (SELECT DISTINCT user_id FROM train_loans)),
lists AS (
  SELECT user_id, cutoff, {TAG_TEXT} AS list_text FROM asked JOIN user_taglist USING (user_id) WHERE insertdate < cutoff
  QUALIFY row_number() OVER (PARTITION BY user_id, cutoff ORDER BY insertdate DESC, taglist DESC NULLS LAST) = 1),
rates AS (
  SELECT user_id, cutoff, avg({_repaid_before_sql("cutoff")}) AS rate
  FROM asked JOIN user_repay_logs log USING (user_id) WHERE due_date < cutoff GROUP BY ALL)
SELECT cutoff, tag, count(*) AS holders, avg(coalesce(rate, 0)) AS tag_ratio
FROM (SELECT DISTINCT user_id, cutoff, unnest(string_split(list_text, '|')) AS tag FROM lists)
LEFT JOIN rates USING (user_id, cutoff) GROUP BY cutoff, tag"""
