"""Batch SQL equivalents of the final results of the plans in ``streams``."""

from duecast.plans.borrowers_sql import ACTIONS_PER_USER, REPAY_HISTORY_PER_USER
from duecast.plans.common_sql import PROFILES_CTES, TAG_LISTS_CTES
from duecast.plans.predictions_sql import EXPECTED_TEST_CASH

STREAM_BEHAVIOR_COUNTS = f"""
SELECT * REPLACE (coalesce(user_beha_1_count, 0) AS user_beha_1_count,
                  coalesce(user_beha_2_count, 0) AS user_beha_2_count,
                  coalesce(user_beha_3_count, 0) AS user_beha_3_count)
FROM {ACTIONS_PER_USER}"""

STREAM_LATEST_PROFILE = f"""
WITH {PROFILES_CTES}
SELECT * FROM profiles
JOIN (SELECT user_id, count(*) AS user_basic_count FROM user_info GROUP BY user_id) USING (user_id)"""

STREAM_TAG_HOLDERS = (
    f"WITH {TAG_LISTS_CTES} SELECT tag, count(*) AS holders FROM holdings GROUP BY tag"
)

STREAM_REPAY_FEATURES = f"""
SELECT user_id, user_repay_count, user_repay_ratio, user_repay_freq, user_repay_interval_max, user_repay_gap_mean
FROM {REPAY_HISTORY_PER_USER}"""

STREAM_DAILY_CASH_RECEIVED = """
SELECT repay_date, count(*) AS payments, coalesce(sum(repay_amt), 0) AS received_amt,
       coalesce(sum(repay_amt) FILTER (repay_date < due_date), 0) AS early_amt
FROM (SELECT DISTINCT * FROM user_repay_logs WHERE repay_date <> DATE '2200-01-01') GROUP BY repay_date"""

STREAM_LOAN_FORECAST = f"""
SELECT listing_id, repay_date, round(greatest(amount, 0), 4) AS repay_amt FROM {EXPECTED_TEST_CASH}"""
