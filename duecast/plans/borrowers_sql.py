"""Reference SQL for the plans in ``borrowers``."""

from duecast.plans.common_sql import (
    LOANS_CTES,
    PROFILES_CTES,
    REPAY_STATS_CTES,
    IS_REPAID,
    TAG_LISTS_CTES,
)


def _summary_stats_sql(prefix: str, value: str, predicate: str = "true") -> str:
    """Build SQL for the mean (null if any value is null), max, min and quartiles of ``value`` where ``predicate`` holds."""
    quartiles = ", ".join(
        f"quantile_cont({value}, 0.{q}) FILTER ({predicate}) AS {prefix}_{q}"
        for q in (25, 50, 75)
    )
    return f"""
    CASE WHEN count(*) FILTER ({predicate} AND {value} IS NULL) = 0 THEN avg({value}) FILTER ({predicate}) END AS {prefix}_mean,
    max({value}) FILTER ({predicate}) AS {prefix}_max, min({value}) FILTER ({predicate}) AS {prefix}_min, {quartiles}"""


def _cohort_filter_sql(cohort: str) -> str:
    return f"user_id IN (SELECT user_id FROM {cohort}_loans)"


_SEGMENT_STATS_CTES = f"""{PROFILES_CTES},
segment_logs AS (
  SELECT dimension, segment, {IS_REPAID} AS repaid, CAST(due_date - repay_date AS INT) AS gap
  FROM user_repay_logs JOIN user_segments USING (user_id)),
modes AS (
  SELECT dimension, segment, gap AS gap_mode FROM segment_logs WHERE repaid AND gap IS NOT NULL
  GROUP BY dimension, segment, gap
  QUALIFY row_number() OVER (PARTITION BY dimension, segment ORDER BY count(*) DESC, gap) = 1),
segment_stats AS (
  SELECT * FROM (
    SELECT dimension, segment, count(*) AS log_rows, count(*) FILTER (repaid) / count(*) AS repay_ratio,
           {_summary_stats_sql("gap", "gap", "repaid")}
    FROM segment_logs GROUP BY dimension, segment)
  LEFT JOIN modes USING (dimension, segment))"""

SEGMENT_REPAY_STATS = f"WITH {_SEGMENT_STATS_CTES} SELECT * FROM segment_stats"


def _segment_features_sql(dimension: str, cohort: str) -> str:
    gap_columns = ", ".join(
        f"gap_{stat} AS {dimension}_repay_gap_{stat}"
        for stat in ("mean", "max", "min", 25, 50, 75, "mode")
    )
    ratio_and_ranks = f"""
      CAST(row_number() OVER (ORDER BY gap_mean NULLS LAST, {dimension}) AS INT) AS {dimension}_mean_gap_rank,
      repay_ratio AS {dimension}_repay_ratio,
      CAST(row_number() OVER (ORDER BY repay_ratio DESC NULLS FIRST, {dimension}) AS INT) AS {dimension}_ratio_rank"""
    return f"""(
  WITH members AS (SELECT user_id, {dimension} FROM profiles WHERE {_cohort_filter_sql(cohort)})
  SELECT * FROM members LEFT JOIN (
    SELECT {dimension}, {gap_columns}, {"repay_ratio AS gender_rey_ratio" if dimension == "gender" else ratio_and_ranks}
    FROM (SELECT DISTINCT {dimension} FROM members WHERE {dimension} IS NOT NULL)
    LEFT JOIN segment_stats ON dimension = '{dimension}' AND segment = CAST({dimension} AS VARCHAR)) USING ({dimension}))"""


GENDER_FEATURES = f"""
WITH {_SEGMENT_STATS_CTES}
SELECT user_id, gender, CAST(gender IS NOT DISTINCT FROM 'male' AS INT) AS gender_male,
       CAST(gender IS NOT DISTINCT FROM 'female' AS INT) AS gender_female, * EXCLUDE (user_id, gender)
FROM {_segment_features_sql("gender", "train")}"""

AGE_FEATURES = (
    f"WITH {_SEGMENT_STATS_CTES} SELECT * FROM {_segment_features_sql('age', 'train')}"
)

PROVINCE_FEATURES = f"""
WITH {_SEGMENT_STATS_CTES}
SELECT user_id, id_province, cell_province, * EXCLUDE (user_id, id_province, cell_province)
FROM {_segment_features_sql("id_province", "train")} JOIN {_segment_features_sql("cell_province", "train")} USING (user_id)"""

_PROFILE_UPDATES = """(
  SELECT user_id, count(*) AS user_basic_count,
         coalesce(count(*) / nullif(max(insertdate) - min(insertdate), 0), 0) AS user_basic_update_freq
  FROM user_info GROUP BY user_id)"""

PROFILE_UPDATE_FEATURES = (
    f"SELECT * FROM {_PROFILE_UPDATES} WHERE {_cohort_filter_sql('train')}"
)

ACTIONS_PER_USER = """(
  WITH types AS (
    SELECT user_id, behavior_type, count(*) AS n FROM user_behavior_logs WHERE behavior_type IS NOT NULL GROUP BY ALL)
  SELECT * FROM (
    SELECT user_id, count(*) AS user_beha_count,
           nullif(count(*) FILTER (behavior_type = 1), 0) AS user_beha_1_count,
           nullif(count(*) FILTER (behavior_type = 2), 0) AS user_beha_2_count,
           nullif(count(*) FILTER (behavior_type = 3), 0) AS user_beha_3_count
    FROM user_behavior_logs GROUP BY user_id)
  LEFT JOIN (
    SELECT user_id, first(behavior_type ORDER BY n DESC, behavior_type) AS user_beha_max_type,
           first(behavior_type ORDER BY n, behavior_type) AS user_beha_min_type
    FROM types GROUP BY user_id) USING (user_id))"""

BEHAVIOR_FEATURES = (
    f"SELECT * FROM {ACTIONS_PER_USER} WHERE {_cohort_filter_sql('train')}"
)

REPAY_HISTORY_PER_USER = f"""(
  SELECT user_id, count(*) AS user_repay_count, count(*) / nullif(max(due_date) - min(due_date), 0) AS user_repay_freq,
         max(step) AS user_repay_interval_max, min(step) AS user_repay_interval_min,
         avg(step) AS user_repay_interval_avg, avg(CAST({IS_REPAID} AS INT)) AS user_repay_ratio,
         {_summary_stats_sql("user_repay_order", "order_id")}, {_summary_stats_sql("user_repay_amt", "due_amt")},
         {_summary_stats_sql("user_repay_gap", "gap", "gap > 0")}
  FROM (SELECT *, CAST(due_date - repay_date AS INT) AS gap,
               CAST(due_date - lag(due_date) OVER (PARTITION BY user_id ORDER BY due_date) AS INT) AS step
        FROM user_repay_logs)
  GROUP BY user_id)"""

REPAY_HISTORY_FEATURES = (
    f"SELECT * FROM {REPAY_HISTORY_PER_USER} WHERE {_cohort_filter_sql('train')}"
)

REPAY_EXTRA_FEATURES = """
SELECT user_id, count(*) AS user_repay_num, max(order_id) AS user_repay_max_order,
       CASE WHEN count(order_id) = count(*) THEN avg(order_id) END AS user_repay_avg_order,
       count(DISTINCT listing_id) AS user_repay_unique_listing, count(repay_date) AS user_repay_is_repay,
       count(repay_date) / count(*) AS user_repay_ratio_2, max(due_amt) AS user_repay_max_due_amt,
       coalesce(sum(due_amt), 0) AS user_repay_sum_due_amt
FROM user_repay_logs GROUP BY user_id"""

_LISTING_TERMS = """(
  SELECT *, principal * rate AS listing_profit, principal * rate / nullif(term, 0) AS listing_repay
  FROM listing_info)"""

LISTING_FEATURES = f"SELECT * FROM (SELECT listing_id FROM train_loans) LEFT JOIN {_LISTING_TERMS} USING (listing_id)"

_TAG_STATS_CTES = f"""{LOANS_CTES}, {TAG_LISTS_CTES}, {REPAY_STATS_CTES},
tag_stats AS (
  SELECT cohort, tag, count(*) AS holders, avg(coalesce(user_repay_ratio, 0)) AS tag_ratio
  FROM borrowers JOIN holdings USING (user_id) LEFT JOIN records USING (user_id) GROUP BY ALL),
extremes AS (
  SELECT cohort, kind, CAST(row_number() OVER (
           PARTITION BY cohort, kind ORDER BY CASE kind WHEN 'hot' THEN -holders ELSE holders END, tag
         ) AS INT) AS tag_rank, tag, holders
  FROM (SELECT *, unnest(['hot', 'cold']) AS kind FROM tag_stats) QUALIFY tag_rank <= 100)"""

HOT_AND_COLD_TAGS = f"WITH {_TAG_STATS_CTES} SELECT * FROM extremes"


def _tag_hits_sql(
    cohort: str, predicate: str = "list_contains(string_split(list_text, '|'), tag)"
) -> str:
    return f"""(
  SELECT user_id, CAST(count(*) FILTER (kind = 'hot' AND {predicate}) AS INT) AS most_100,
         CAST(count(*) FILTER (kind = 'cold' AND {predicate}) AS INT) AS least_100,
         CAST(most_100 > 0 AS INT) AS is_in_most_100, CAST(least_100 > 0 AS INT) AS is_in_least_100,
         max(snapshots) AS user_tag_count, CAST(max(len(string_split(list_text, '|'))) AS INT) AS user_tag_len
  FROM borrowers JOIN tag_lists USING (user_id) JOIN extremes USING (cohort)
  WHERE cohort = '{cohort}' GROUP BY user_id)"""


TAG_FEATURES = f"WITH {_TAG_STATS_CTES} SELECT * FROM {_tag_hits_sql('train')}"

TAG_SUBSTRING_HITS = f"""
WITH {_TAG_STATS_CTES}
SELECT * EXCLUDE (user_tag_count, user_tag_len) FROM {_tag_hits_sql("train", "contains(list_text, tag)")}"""

_TAG_RATES = "SELECT tag, holders, tag_ratio FROM tag_stats WHERE cohort = 'train'"

TAG_REPAY_RATES = f"WITH {_TAG_STATS_CTES} {_TAG_RATES}"

_TAG_RATE_SUMMARY = f"""(
  SELECT user_id, avg(tag_ratio) AS tag_ratio_mean, max(tag_ratio) AS tag_ratio_max, min(tag_ratio) AS tag_ratio_min,
         quantile_cont(tag_ratio, 0.5) AS tag_ratio_50
  FROM pieces JOIN ({_TAG_RATES}) USING (tag) GROUP BY user_id)"""

TAG_RATE_FEATURES = f"WITH {_TAG_STATS_CTES} SELECT * FROM {_TAG_RATE_SUMMARY} WHERE {_cohort_filter_sql('train')}"


def _wide_table_sql(cohort: str, outcome_columns: str = "") -> str:
    return f"""
WITH {_SEGMENT_STATS_CTES}, {_TAG_STATS_CTES},
user_names AS (
  SELECT user_id, dimension || '_' || segment AS name FROM user_segments
  UNION ALL
  SELECT user_id, unnest(['user_beha_max_type_' || user_beha_max_type, 'user_beha_min_type_' || user_beha_min_type])
  FROM {ACTIONS_PER_USER}),
known_names AS (
  SELECT user_id, list(name ORDER BY name) AS indicators FROM user_names
  WHERE name IN (SELECT name FROM user_names WHERE {_cohort_filter_sql("train")}) GROUP BY user_id)
SELECT * EXCLUDE (gender, id_province, cell_province, user_beha_max_type, user_beha_min_type)
         REPLACE (coalesce(indicators, []) AS indicators)
FROM (SELECT listing_id, user_id, due_amt {outcome_columns} FROM loans WHERE cohort = '{cohort}')
LEFT JOIN {_LISTING_TERMS} USING (listing_id)
LEFT JOIN {_segment_features_sql("gender", cohort)} USING (user_id)
LEFT JOIN {_segment_features_sql("age", cohort)} USING (user_id)
LEFT JOIN {_segment_features_sql("id_province", cohort)} USING (user_id)
LEFT JOIN {_segment_features_sql("cell_province", cohort)} USING (user_id)
LEFT JOIN {_PROFILE_UPDATES} USING (user_id)
LEFT JOIN {ACTIONS_PER_USER} USING (user_id)
LEFT JOIN {_tag_hits_sql(cohort)} USING (user_id)
LEFT JOIN {_TAG_RATE_SUMMARY} USING (user_id)
LEFT JOIN {REPAY_HISTORY_PER_USER} USING (user_id)
LEFT JOIN known_names USING (user_id)"""


EXTRACT_TRAIN_FEATURES = _wide_table_sql(
    "train",
    ", CAST(due_date - paid_on AS INT) AS repay_gap, CAST(paid_on IS NOT NULL AS INT) AS is_repay",
)

EXTRACT_TEST_FEATURES = _wide_table_sql("test")
