"""SQL equivalents of the plans in ``saved_models``."""

from duecast.plans.common_sql import TREE_NODES_CTES

MODEL_NODES = f"WITH RECURSIVE {TREE_NODES_CTES} SELECT * EXCLUDE (used) FROM nodes"

_RANKED_FEATURES_CTES = f"""{TREE_NODES_CTES},
ranked AS (
  SELECT model_name, feature, count(node) AS splits, coalesce(sum(gain), 0) AS gain,
         CAST(row_number() OVER (PARTITION BY model_name ORDER BY count(node) DESC, place) AS INT) AS feature_rank
  FROM (SELECT model_name, unnest(feature_names) AS feature, generate_subscripts(feature_names, 1) AS place
        FROM saved_models)
  LEFT JOIN (SELECT * FROM nodes WHERE used) USING (model_name, feature)
  GROUP BY model_name, feature, place)"""

FEATURE_IMPORTANCE = f"""
WITH RECURSIVE {_RANKED_FEATURES_CTES}
SELECT model_name, feature, splits, gain, CASE WHEN splits > 0 THEN feature_rank END AS split_rank FROM ranked"""

TOP_FEATURE_LISTS = f"""
WITH RECURSIVE {_RANKED_FEATURES_CTES}
SELECT 'fill' AS list_name, feature, feature_rank, splits FROM ranked
WHERE model_name = 'selector' AND feature_rank <= 50
  AND feature NOT IN ('least_100', 'tag_ratio_max', 'tag_ratio_50', 'tag_ratio_mean')
UNION ALL
SELECT 'train', feature, feature_rank, splits FROM ranked
WHERE model_name = 'selector' AND feature_rank <= 40
  AND feature NOT IN (
    'user_repay_amt_25', 'user_repay_amt_50', 'user_repay_amt_75', 'user_repay_amt_min', 'user_repay_amt_mean',
    'tag_ratio_mean', 'tag_ratio_50', 'user_repay_gap_75', 'id_province_repay_ratio', 'cell_province_repay_gap_mean',
    'user_repay_freq', 'user_repay_interval_max', 'listing_repay')"""

SPLIT_VALUE_HISTOGRAM = f"""
WITH RECURSIVE {TREE_NODES_CTES},
ranged AS (
  SELECT model_name, feature, threshold, count(DISTINCT threshold) OVER same AS n,
         min(threshold) OVER same - if(n = 1, 0.5, 0) AS lo, max(threshold) OVER same + if(n = 1, 0.5, 0) AS hi
  FROM nodes WHERE used AND feature IS NOT NULL WINDOW same AS (PARTITION BY model_name, feature)),
binned AS (SELECT *, CAST(least(floor(n * (threshold - lo) / (hi - lo) + 1e-9), n - 1) AS INT) AS bin FROM ranged)
SELECT model_name, feature, bin, lo + (bin + 1) * (hi - lo) / n AS right_edge, count(*) AS splits
FROM binned GROUP BY ALL"""

TRIM_SAVED_MODELS = f"""
WITH RECURSIVE {TREE_NODES_CTES},
copies AS (
  SELECT model_name, num_class, CAST(len(feature_names) AS INT) AS features,
         unnest(['full', 'best', 'rollback']) AS version,
         unnest([stored, coalesce(best_iteration, stored), stored - 1]) AS cut
  FROM saved_models
  LEFT JOIN (SELECT model_name, max(iteration) AS stored FROM saved_trees GROUP BY model_name) USING (model_name))
SELECT copies.model_name, version, CAST(count(DISTINCT iteration) AS INT) AS iterations,
       count(DISTINCT tree_id) AS trees, num_class AS trees_per_iteration,
       count(*) FILTER (node LIKE 'leaf%') AS leaves, coalesce(max(depth), 0) AS max_depth,
       features, CAST(count(DISTINCT feature) AS INT) AS used_features
FROM copies LEFT JOIN nodes ON nodes.model_name = copies.model_name AND iteration <= cut
GROUP BY copies.model_name, version, num_class, features"""
