"""SQL equivalents of the plans in ``tables``."""

from duecast.plans.common_sql import (
    LOANS_CTES,
    PROFILES_CTES,
    IS_REPAID,
    TAG_LISTS_CTES,
    loan_days_cte,
    parse_amount_sql,
    parse_date_sql,
)

_LOG_COLUMNS = "user_id, listing_id, order_id, due_date, due_amt, repay_date, repay_amt"

_PARSED_LINES_CTES = rf"""
split_lines AS (
  SELECT line_id, file_name, list_transform(string_split(line, ','), lambda f: nullif(nullif(f, ''), '\N')) AS f
  FROM repay_log_lines WHERE line IS DISTINCT FROM '{_LOG_COLUMNS.replace(" ", "")}'),
typed_lines AS (
  SELECT *,
         CASE WHEN regexp_full_match(f[1], '[0-9]{{1,18}}') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '[0-9]{{1,18}}') THEN TRY_CAST(f[2] AS BIGINT) END AS listing_id,
         CASE WHEN regexp_full_match(f[3], '[0-9]{{1,9}}') THEN TRY_CAST(f[3] AS INT) END AS order_id,
         {parse_date_sql("f[4]")} AS due_date, {parse_amount_sql("f[5]")} AS due_amt,
         {parse_date_sql("f[6]")} AS repay_date, {parse_amount_sql("f[7]")} AS repay_amt
  FROM split_lines),
judged_lines AS (
  SELECT *,
         CASE WHEN f IS NULL OR len(f) <> 7 THEN 'bad_shape'
              WHEN list_transform(f, lambda text: text IS NULL) <> [
                user_id IS NULL, listing_id IS NULL, order_id IS NULL, due_date IS NULL,
                due_amt IS NULL, repay_date IS NULL, repay_amt IS NULL] THEN 'bad_value'
              WHEN user_id IS NULL OR listing_id IS NULL OR order_id IS NULL OR due_date IS NULL THEN 'missing_key'
              ELSE 'ok' END AS status
  FROM typed_lines)"""

INGEST_REPAY_LOG_LINES = f"""
WITH {_PARSED_LINES_CTES}
SELECT line_id, file_name, status, {_LOG_COLUMNS} FROM judged_lines WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, file_name, status FROM judged_lines WHERE status <> 'ok'"""

MERGE_REPAY_LOG_DELIVERIES = f"""
WITH {_PARSED_LINES_CTES},
winners AS (
  SELECT {_LOG_COLUMNS} FROM judged_lines WHERE status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY listing_id, order_id ORDER BY line_id DESC) = 1)
SELECT *, 'kept' AS outcome FROM user_repay_logs ANTI JOIN winners USING (listing_id, order_id)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN user_repay_logs USING (listing_id, order_id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN user_repay_logs USING (listing_id, order_id)"""

LATEST_USER_PROFILE = f"WITH {PROFILES_CTES} SELECT * FROM profiles"

LATEST_USER_TAGS = f"""
WITH {TAG_LISTS_CTES}
SELECT user_id, insertdate, list_text AS taglist, string_split(list_text, '|') AS tags,
       CAST(len(string_split(list_text, '|')) AS INT) AS user_tag_len
FROM tag_lists"""

CLEAN_REPAY_LOGS = f"""
SELECT user_id, listing_id, order_id, due_date, due_amt,
       CAST({IS_REPAID} AS INT) AS is_repay, CAST(due_date - repay_date AS INT) AS repay_gap
FROM user_repay_logs"""

LABEL_LOANS = f"""
WITH {LOANS_CTES}
SELECT listing_id, user_id, paid_on AS repay_date, paid_amt AS repay_amt, CAST(paid_on IS NOT NULL AS INT) AS is_repay,
       CAST(due_date - paid_on AS INT) AS repay_gap, label, CAST(due_date - auditing_date AS INT) AS window_days
FROM labelled"""

COHORT_SOURCE_COVERAGE = "\nUNION ALL".join(
    f"""
SELECT '{cohort}' AS cohort, '{source}' AS source_table,
       (SELECT count(DISTINCT user_id) FROM {cohort}_loans) AS cohort_users,
       count(*) FILTER (is_member) AS covered_users,
       CAST(coalesce(sum(n) FILTER (is_member), 0) AS BIGINT) AS kept_rows,
       CAST(coalesce(sum(n) FILTER (NOT is_member), 0) AS BIGINT) AS dropped_rows,
       coalesce(max(n) FILTER (is_member), 0) AS max_user_rows
FROM (SELECT user_id IN (SELECT user_id FROM {cohort}_loans) AS is_member, count(*) AS n
      FROM {source} GROUP BY user_id)"""
    for cohort in ("train", "test")
    for source in ("user_info", "user_taglist", "user_behavior_logs", "user_repay_logs")
)

CHECK_SUBMISSION_SAMPLE = f"""
WITH {LOANS_CTES}, {loan_days_cte("test", with_deal_day=True)},
asked AS (SELECT listing_id, repay_date AS day, count(*) AS n FROM submission_sample GROUP BY ALL),
checked AS (
  SELECT listing_id, count(cohort) > 0 AS known_loan, CAST(coalesce(sum(n), 0) AS BIGINT) AS sample_rows,
         CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS repeated_rows,
         count(*) FILTER (n IS NULL) AS missing_days, count(*) FILTER (cohort IS NULL) AS extra_days
  FROM asked FULL JOIN days USING (listing_id, day) GROUP BY listing_id)
SELECT *, known_loan AND repeated_rows = 0 AND missing_days = 0 AND extra_days = 0 AS is_complete FROM checked"""

PACKED_USER_HISTORIES = """
WITH dates AS (
  SELECT user_id, string_agg(strftime(due_date, '%Y%m%d'), ':' ORDER BY due_date) AS due_dates,
         max(due_date) AS last_due_date, CAST(max(due_date) - min(due_date) AS INT) AS span_days
  FROM (SELECT DISTINCT user_id, due_date FROM user_repay_logs) GROUP BY user_id),
actions AS (
  SELECT user_id, string_agg(behavior_type || ':' || n, '+' ORDER BY behavior_type) AS behavior_counts,
         CAST(sum(n) FILTER (behavior_type IS NOT NULL) AS BIGINT) AS typed_actions
  FROM (SELECT user_id, behavior_type, count(*) AS n FROM user_behavior_logs GROUP BY ALL) GROUP BY user_id)
SELECT user_id, due_dates, behavior_counts, last_due_date, span_days, typed_actions
FROM dates FULL JOIN actions USING (user_id)"""
