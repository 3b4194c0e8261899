"""Common table expressions (CTEs) shared by the reference SQL of several plans."""

IS_REPAID = "(repay_date IS DISTINCT FROM DATE '2200-01-01')"


def parse_date_sql(column: str) -> str:
    is_valid_format = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid_format} THEN TRY_CAST({column} AS DATE) END"


def parse_amount_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({column} AS DOUBLE) END"


LOANS_CTES = f"""
parsed_loans AS (
  SELECT listing_id, user_id, auditing_date, due_date, due_amt,
         {parse_date_sql("repay_date")} AS paid_on, {parse_amount_sql("repay_amt")} AS paid_amt
  FROM train_loans),
labelled AS (
  SELECT *, CAST(CASE WHEN due_date - paid_on BETWEEN 0 AND 31 THEN due_date - paid_on ELSE 32 END AS INT) AS label
  FROM parsed_loans),
loans AS (
  SELECT 'train' AS cohort, * FROM labelled
  UNION ALL
  SELECT 'test', listing_id, user_id, auditing_date, due_date, due_amt, NULL, NULL, NULL FROM test_loans),
borrowers AS (SELECT DISTINCT cohort, user_id FROM loans)"""

PROFILES_CTES = """
raw_profiles AS (
  SELECT * FROM user_info
  QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY insertdate DESC, gender DESC NULLS LAST, age DESC NULLS LAST, id_province DESC NULLS LAST,
             cell_province DESC NULLS LAST, id_city DESC NULLS LAST) = 1),
profiles AS (
  SELECT * REPLACE (CASE gender WHEN '男' THEN 'male' WHEN '女' THEN 'female' ELSE gender END AS gender)
  FROM raw_profiles),
user_segments AS (
  SELECT * FROM (
    SELECT user_id, 'gender' AS dimension, gender AS segment FROM profiles
    UNION ALL SELECT user_id, 'age', CAST(age AS VARCHAR) FROM profiles
    UNION ALL SELECT user_id, 'id_province', id_province FROM profiles
    UNION ALL SELECT user_id, 'cell_province', cell_province FROM profiles)
  WHERE segment IS NOT NULL)"""

TAG_TEXT = r"CASE WHEN taglist IS NULL OR taglist = '\N' THEN 'NULL' ELSE taglist END"

TAG_LISTS_CTES = f"""
tag_lists AS (
  SELECT user_id, insertdate, {TAG_TEXT} AS list_text, count(*) OVER (PARTITION BY user_id) AS snapshots
  FROM user_taglist
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY insertdate DESC, taglist DESC NULLS LAST) = 1),
pieces AS (SELECT user_id, unnest(string_split(list_text, '|')) AS tag FROM tag_lists),
holdings AS (SELECT DISTINCT user_id, tag FROM pieces)"""

REPAY_STATS_CTES = f"""
records AS (
  SELECT user_id, count(*) AS user_repay_count, avg(CAST({IS_REPAID} AS INT)) AS user_repay_ratio,
         avg(due_date - repay_date) FILTER (due_date > repay_date) AS user_repay_gap_mean
  FROM user_repay_logs GROUP BY user_id)"""

INPUT_NAMES = "due_amt, term, rate, principal, user_repay_count, user_repay_ratio, user_repay_gap_mean, age, user_beha_count"

MODEL_INPUTS_CTES = f"""{LOANS_CTES}, {PROFILES_CTES}, {REPAY_STATS_CTES},
inputs AS MATERIALIZED (
  SELECT loans.*, CAST(term AS DOUBLE) AS term, rate, principal, CAST(user_repay_count AS DOUBLE) AS user_repay_count,
         user_repay_ratio, user_repay_gap_mean, CAST(age AS DOUBLE) AS age, CAST(actions AS DOUBLE) AS user_beha_count
  FROM loans
  LEFT JOIN listing_info USING (listing_id)
  LEFT JOIN records USING (user_id)
  LEFT JOIN profiles USING (user_id)
  LEFT JOIN (SELECT user_id, count(*) AS actions FROM user_behavior_logs GROUP BY user_id) USING (user_id)),
input_values AS MATERIALIZED (
  SELECT cohort, listing_id, label, feature, x FROM inputs UNPIVOT INCLUDE NULLS (x FOR feature IN ({INPUT_NAMES})))"""

# Requires WITH RECURSIVE.
TREE_NODES_CTES = """
subtrees(tree_id, body, parent, side, depth) AS (
  SELECT tree_id, CAST(tree_structure AS JSON), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), 0 FROM saved_trees
  UNION ALL
  SELECT tree_id, unnest([json_extract(body, '$.left_child'), json_extract(body, '$.right_child')]),
         'split' || (body ->> 'split_index'), unnest(['left', 'right']), depth + 1
  FROM subtrees WHERE json_exists(body, '$.left_child')),
nodes AS MATERIALIZED (
  SELECT tree_id, coalesce('split' || (body ->> 'split_index'), 'leaf' || (body ->> 'leaf_index')) AS node,
         model_name, iteration, class_id, parent, side, depth,
         feature_names[CAST(body ->> 'split_feature' AS INT) + 1] AS feature,
         CAST(body ->> 'threshold' AS DOUBLE) AS threshold,
         CAST(body ->> 'default_left' AS BOOLEAN) AS default_left,
         CAST(body ->> 'split_gain' AS DOUBLE) AS gain,
         CAST(coalesce(body ->> 'internal_value', body ->> 'leaf_value') AS DOUBLE) AS node_value,
         CAST(coalesce(body ->> 'internal_count', body ->> 'leaf_count') AS BIGINT) AS node_count,
         iteration <= coalesce(best_iteration, iteration) AS used
  FROM subtrees JOIN saved_trees USING (tree_id) JOIN saved_models USING (model_name))"""


def scoring_ctes(cohort: str, *models: str, used_only: bool = True) -> str:
    """Build CTEs for a cohort's leaves (``reached``), raw ``scores`` and probabilities (``chances``). Requires WITH RECURSIVE."""
    model_names = ", ".join(f"'{model}'" for model in models)
    return f"""{MODEL_INPUTS_CTES}, {TREE_NODES_CTES},
roots AS (
  SELECT list({{'tree_id': tree_id, 'node': node}}) FROM nodes
  WHERE parent IS NULL AND model_name IN ({model_names}) AND (used OR NOT {used_only})),
walk(listing_id, tree_id, node) AS (
  SELECT listing_id, unnest((FROM roots), recursive := true) FROM inputs WHERE cohort = '{cohort}'
  UNION ALL
  SELECT turn.listing_id, turn.tree_id, child.node
  FROM (
    SELECT walk.*, CASE WHEN coalesce(x <= threshold, default_left) THEN 'left' ELSE 'right' END AS side
    FROM walk JOIN nodes USING (tree_id, node) JOIN input_values USING (listing_id, feature)
    WHERE cohort = '{cohort}') turn
  JOIN nodes child ON child.tree_id = turn.tree_id AND child.parent = turn.node AND child.side = turn.side),
reached AS (SELECT * FROM walk JOIN nodes USING (tree_id, node) WHERE feature IS NULL),
scores AS (SELECT listing_id, model_name, class_id, sum(node_value) AS score FROM reached GROUP BY ALL),
chances AS (
  SELECT scores.*,
         CASE objective WHEN 'binary' THEN 1 / (1 + exp(-score))
              ELSE exp(score) / sum(exp(score)) OVER (PARTITION BY listing_id, model_name) END AS p
  FROM scores JOIN saved_models USING (model_name)),
ensemble AS (SELECT listing_id, class_id, avg(p) AS p FROM chances GROUP BY ALL)"""


def loan_days_cte(cohort: str, with_deal_day: bool) -> str:
    """Build the ``days`` CTE: one row per cohort loan and ``day``, with the ``class_id`` for repayment that day, if any."""
    return f"""
days AS (
  SELECT *, due_date - days_early AS day, CASE WHEN days_early <= 31 THEN days_early END AS class_id
  FROM (SELECT *, CAST(unnest(range(greatest(due_date - auditing_date + {int(with_deal_day)}, 1))) AS INT) AS days_early
        FROM loans WHERE cohort = '{cohort}'))"""
