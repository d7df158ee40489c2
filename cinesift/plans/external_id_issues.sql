WITH f AS (
  SELECT record_id, metadata IS NOT NULL AS has, metadata.tmdb_id AS t, metadata.imdb_id AS i, metadata.popularity AS p
  FROM catalog_records
)
SELECT record_id, 'tmdb_missing' AS rule, 'warning' AS severity, 1::BIGINT AS n FROM f WHERE NOT has OR t IS NULL OR t = 0
UNION ALL
SELECT record_id, 'tmdb_invalid', 'error', 1 FROM f WHERE has AND t < 0
UNION ALL
SELECT record_id, 'imdb_missing', 'info', 1 FROM f WHERE has AND (i IS NULL OR i = '')
UNION ALL
SELECT record_id, 'imdb_format', 'warning', 1 FROM f WHERE has AND i <> '' AND NOT regexp_full_match(i, 'tt[0-9]{7,8}')
UNION ALL
SELECT record_id, 'popularity_negative', 'error', 1 FROM f WHERE has AND p < 0
UNION ALL
SELECT record_id, 'popularity_high', 'info', 1 FROM f WHERE has AND p > 1000
