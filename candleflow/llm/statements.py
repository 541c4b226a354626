"""Reference DuckDB SQL for selected queries, run against views named after the corpus tables."""

EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
  SELECT doc_id,
    sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
  doc_id = keep_id AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
  ) AS words
  FROM documents
),
placed AS (
  SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
  FROM worded
),
shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
  ) AS shingle
  FROM placed
  QUALIFY place <= greatest(n - 5, 0)
),
sizes AS MATERIALIZED (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
  SELECT a.doc_id, b.doc_id AS other
  FROM sized a JOIN sized b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
  HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, origin) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id, count(*) AS component_size
FROM reached JOIN sizes USING (doc_id)
GROUP BY ALL
"""

INFILLED_TEXTS_SQL = r"""
WITH drawn AS (
  SELECT doc_id, coalesce(text, '') AS whole,
    regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
    [('0x' || substr(sha256('1:' || doc_id), 8 * k + 1, 8))::BIGINT FOR k IN range(4)] AS draws
  FROM documents
),
cut AS (
  SELECT *, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
    coalesce(array_to_string(units[:cuts[1]], ''), '') AS front,
    coalesce(array_to_string(units[cuts[1] + 1:cuts[2]], ''), '') AS middle,
    coalesce(array_to_string(units[cuts[2] + 1:], ''), '') AS back,
    CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
      WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
  FROM drawn
)
SELECT doc_id, n, form,
  if(form = 'plain', NULL, length(front)) AS prefix_chars,
  if(form = 'plain', NULL, length(middle)) AS middle_chars,
  sha256(CASE form WHEN 'psm' THEN '<P>' || front || '<S>' || back || '<M>' || middle
    WHEN 'spm' THEN '<S>' || back || '<P>' || front || '<M>' || middle
    ELSE whole END) AS output_sha256,
  sha256(whole) AS restored_sha256
FROM cut
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE worded AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS whole,
    regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
  FROM documents
),
judged AS MATERIALIZED (
  SELECT part, quality, toxic, list_distinct([
    if(len(words) < 200, 'A', NULL),
    if(100 * list_unique(words) < 50 * len(words), 'B', NULL),
    if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 3 * length(whole), 'C', NULL),
    if(regexp_matches(whole, '[#$%&*|]'), 'D', NULL),
    if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', NULL)
  ]) AS failed
  FROM worded LEFT JOIN labels USING (doc_id)
),
orders(filter_order) AS (
  SELECT ''
  UNION ALL
  SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS names(letter)
  WHERE NOT contains(filter_order, letter)
),
steps AS (
  SELECT *, filter_order[step] AS letter, list_contains(failed, letter) AS fails,
    list_has_any(failed, split(filter_order, '')[:step - 1]) AS is_gone
  FROM judged, orders, range(1, 6) AS numbers(step)
  WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step,
  count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
  count(*) FILTER (fails AND NOT is_gone) AS removed,
  count(*) FILTER (fails AND is_gone) AS redundant,
  count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
  count(*) FILTER (fails AND NOT is_gone AND quality = 1) AS good_lost,
  count(*) FILTER (fails AND NOT is_gone AND toxic = 1) AS toxic_lost,
  (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM steps
GROUP BY part, filter_order, step, letter
"""
