"""SQL equivalent of the risk segmentation, with the decision tree unrolled level by level."""

from duecast.plans.common_sql import LOANS_CTES, PROFILES_CTES


def _segment_level_ctes(level: int) -> str:
    """Build the CTEs that split the nodes at ``level``, deriving ``placed<level + 1>`` from ``placed<level>``."""
    return f"""
held{level} AS MATERIALIZED (
  SELECT *, unnest([CAST(age AS VARCHAR), id_province, cell_province, id_city]) AS value, unnest(range(4)) AS category
  FROM placed{level} WHERE segment >= {2**level}),
shares{level} AS MATERIALIZED (
  SELECT segment, category, value, count(*) AS size, sum(overdue) AS overdue, sum(overdue) / count(*) AS share
  FROM held{level} WHERE cohort = 'train' GROUP BY ALL),
cuts{level} AS (
  SELECT segment, category, share AS cut, low * low / low_size + high * high / high_size AS score
  FROM (
    SELECT *, sum(size) OVER up_to AS low_size, sum(size) OVER whole - low_size AS high_size,
           sum(overdue) OVER up_to AS low, sum(overdue) OVER whole - low AS high
    FROM shares{level} WINDOW whole AS (PARTITION BY segment, category), up_to AS (whole ORDER BY share))
  WHERE least(low_size, high_size) >= 20
  QUALIFY score >= max(score) OVER (PARTITION BY segment) * (1 - 1e-9)),
moves{level} AS (
  SELECT cohort, listing_id, 2 * best.segment + CASE WHEN share <= cut THEN 0 ELSE 1 END AS child
  FROM (FROM cuts{level} QUALIFY row_number() OVER (PARTITION BY segment ORDER BY category, cut) = 1) AS best
  JOIN held{level} AS held USING (segment, category)
  LEFT JOIN shares{level} AS known
    ON known.segment = best.segment AND known.category = best.category AND known.value IS NOT DISTINCT FROM held.value),
placed{level + 1} AS MATERIALIZED (
  SELECT * EXCLUDE (child) REPLACE (coalesce(child, segment) AS segment)
  FROM placed{level} LEFT JOIN moves{level} USING (cohort, listing_id))"""


ASSIGN_RISK_SEGMENTS = f"""
WITH {LOANS_CTES}, {PROFILES_CTES},
placed0 AS MATERIALIZED (
  SELECT cohort, listing_id, CAST(label = 32 AS INT) AS overdue, age, id_province, cell_province, id_city, 1 AS segment
  FROM loans LEFT JOIN profiles USING (user_id)),
{",".join(map(_segment_level_ctes, range(3)))}
SELECT cohort, listing_id, segment, count(overdue) OVER (PARTITION BY segment) AS segment_loans,
       avg(overdue) OVER (PARTITION BY segment) AS overdue_rate
FROM placed3"""
