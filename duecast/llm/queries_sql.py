"""DuckDB SQL reference implementations of some of the reports in ``queries``."""

EXACT_DEDUP = r"""
WITH normalised AS (
  SELECT doc_id, length(coalesce(text, '')) AS characters,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER by_merit AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER by_merit = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW by_merit AS (PARTITION BY content ORDER BY characters DESC, doc_id NULLS LAST)"""

SUBSTRING_DEDUP = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
passages AS (
  SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
  QUALIFY count(*) OVER ahead = 20),
later AS (FROM passages QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM later),
kept AS (
  SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
  FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""

_PLAIN_WORDS = r"""regexp_extract_all(
  translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
  '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_DECONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 13) AS width FROM benchmark WHERE width > 0),
wanted AS (
  SELECT DISTINCT CAST(item_id AS VARCHAR) AS item, words[place : place + width - 1] AS passage
  FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items)),
passages AS (
  SELECT doc_id, range(place, place + width) AS places, words[place : place + width - 1] AS passage
  FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM texts, (SELECT DISTINCT width FROM items))),
hits AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS found
  FROM (SELECT doc_id, item, unnest(places) AS place FROM passages JOIN wanted USING (passage)) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

LINE_DEDUP = r"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
placed AS (
  SELECT doc_id, place, line,
         translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM texts)),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM placed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""
