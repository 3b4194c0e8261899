"""SQL equivalents of the plans in ``training_data`` that involve no randomness."""

from duecast.plans.common_sql import (
    INPUT_NAMES,
    MODEL_INPUTS_CTES,
    LOANS_CTES,
    PROFILES_CTES,
    loan_days_cte,
)

MODEL_INPUT_MATRIX = f"WITH {MODEL_INPUTS_CTES} SELECT cohort, listing_id, label, {INPUT_NAMES} FROM inputs"

FEATURE_NULL_PROFILE = f"""
WITH {MODEL_INPUTS_CTES}
SELECT cohort, feature, count(*) AS loans, count(*) - count(x) AS null_count, count(*) = count(x) AS is_complete,
       min(x) AS min_value, max(x) AS max_value
FROM input_values GROUP BY cohort, feature"""


def _category_code_joins_sql(columns: tuple[str, ...], fit_filter: str) -> str:
    return "".join(
        f"""
LEFT JOIN (
  SELECT {name}, CAST(row_number() OVER (ORDER BY {name}) - 1 AS INT) AS {name}_code
  FROM (SELECT DISTINCT {name} FROM raw_profiles WHERE {name} IS NOT NULL AND {fit_filter})) USING ({name})"""
        for name in columns
    )


ENCODE_PROFILE_LABELS = f"""
WITH {PROFILES_CTES}
SELECT user_id, gender_code, id_province_code, id_city_code, gender, id_province, id_city
FROM raw_profiles {_category_code_joins_sql(("gender", "id_province", "id_city"), "true")}"""

ENCODE_TEST_CATEGORIES = f"""
WITH {PROFILES_CTES}
SELECT listing_id, id_province_code, cell_province_code, id_city_code,
       CAST(list_count([id_province, cell_province, id_city])
            - list_count([id_province_code, cell_province_code, id_city_code]) AS INT) AS unseen_values
FROM test_loans LEFT JOIN raw_profiles USING (user_id)
{_category_code_joins_sql(("id_province", "cell_province", "id_city"), "user_id IN (SELECT user_id FROM train_loans)")}"""

ONE_HOT_PROFILES = f"""
WITH {LOANS_CTES}, {PROFILES_CTES},
named AS (
  SELECT cohort, user_id, dimension || '_' || segment AS name FROM borrowers LEFT JOIN user_segments USING (user_id)),
vocabulary AS (
  SELECT name, CAST(row_number() OVER (ORDER BY name) - 1 AS INT) AS place
  FROM (SELECT DISTINCT name FROM named WHERE cohort = 'train' AND name IS NOT NULL))
SELECT cohort, user_id, CAST((SELECT count(*) FROM vocabulary) AS INT) AS width,
       coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS hot_positions,
       coalesce(list(name ORDER BY place) FILTER (place IS NOT NULL), []) AS hot_names
FROM named LEFT JOIN vocabulary USING (name) GROUP BY cohort, user_id"""

LOAN_DAY_GRID = f"""
WITH {LOANS_CTES}, {loan_days_cte("train", with_deal_day=False)}
SELECT listing_id, day AS repay_date, days_early FROM days"""

BALANCED_CLASS_WEIGHTS = f"""
WITH {LOANS_CTES}
SELECT listing_id, label,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS class_weight,
       class_weight * due_amt AS weight
FROM labelled"""

RANKING_GROUPS = f"""
WITH {LOANS_CTES}
SELECT listing_id, CAST(dense_rank() OVER (ORDER BY auditing_date) - 1 AS INT) AS group_id,
       row_number() OVER (ORDER BY auditing_date, listing_id) - 1 AS row_index,
       rank() OVER (ORDER BY auditing_date) - 1 AS group_start,
       count(*) OVER (PARTITION BY auditing_date) AS group_size,
       CASE label WHEN 32 THEN 0 WHEN 0 THEN 1 ELSE 2 END AS relevance
FROM labelled"""
