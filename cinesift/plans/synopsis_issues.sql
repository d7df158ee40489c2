WITH r AS (
  SELECT record_id, trim(synopsis) AS s FROM catalog_records
),
f AS (
  SELECT record_id, s, s IS NULL OR s = '' AS blank, length(s) AS len,
         len(string_split_regex(s, '\s+')) AS nw, CASE WHEN contains(lower(s), 'no overview found') THEN 1 ELSE 0 END + CASE WHEN contains(lower(s), 'plot unknown') THEN 1 ELSE 0 END + CASE WHEN contains(lower(s), 'synopsis unavailable') THEN 1 ELSE 0 END + CASE WHEN contains(lower(s), 'description not available') THEN 1 ELSE 0 END + CASE WHEN contains(lower(s), 'coming soon') THEN 1 ELSE 0 END + CASE WHEN contains(lower(s), 'plot summary') THEN 1 ELSE 0 END + CASE WHEN contains(lower(s), 'lorem ipsum') THEN 1 ELSE 0 END + CASE WHEN contains(lower(s), 'placeholder text') THEN 1 ELSE 0 END + CASE WHEN contains(lower(s), 'to be announced') THEN 1 ELSE 0 END + CASE WHEN contains(lower(s), 'tba') THEN 1 ELSE 0 END + CASE WHEN contains(lower(s), 'synopsis pending') THEN 1 ELSE 0 END + CASE WHEN contains(lower(s), 'overview missing') THEN 1 ELSE 0 END AS nph
  FROM r
),
tok AS (
  SELECT record_id, regexp_replace(lower(w), '^[.,!?;:]+|[.,!?;:]+$', '', 'g') AS t
  FROM (SELECT record_id, unnest(string_split_regex(s, '\s+')) AS w FROM f WHERE NOT blank)
),
rep AS (SELECT DISTINCT record_id FROM (SELECT record_id, t, count(*) AS c FROM tok GROUP BY ALL) WHERE c > 3 AND length(t) > 3)
SELECT record_id, 'blank' AS rule, 'critical' AS severity, 1::BIGINT AS n FROM f WHERE blank
UNION ALL
SELECT record_id, 'short', CASE WHEN len < 50 THEN 'error' ELSE 'warning' END, 1 FROM f WHERE NOT blank AND len < 100
UNION ALL
SELECT record_id, 'few_words', CASE WHEN nw < 10 THEN 'error' ELSE 'warning' END, 1 FROM f WHERE NOT blank AND nw < 20
UNION ALL
SELECT record_id, 'placeholder', 'error', nph FROM f WHERE NOT blank AND nph > 0
UNION ALL
SELECT record_id, 'repetition', 'warning', 1 FROM f WHERE NOT blank AND nw > 5 AND record_id IN (SELECT record_id FROM rep)
