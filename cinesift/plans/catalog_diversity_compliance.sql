WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
n AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE coalesce(metadata.origin_country, 'US') = 'US') / count(*) AS us,
             count(*) FILTER (WHERE coalesce(metadata.original_language, 'en') = 'en') / count(*) AS en,
             count(*) FILTER (WHERE release_year >= 2000) / count(*) AS modern FROM items),
g AS (SELECT count(DISTINCT g) AS genres FROM (SELECT unnest(list_transform(genres, lambda x: trim(x))) AS g FROM items)),
v AS (
  SELECT 'us_share' AS violation, CASE WHEN us > 0.8 THEN 'HIGH' WHEN us > 0.7 THEN 'MEDIUM' END AS level, us::DOUBLE AS value FROM n
  UNION ALL SELECT 'en_share', CASE WHEN en > 0.8 THEN 'MEDIUM' END, en FROM n
  UNION ALL SELECT 'few_genres', CASE WHEN genres < 10 THEN 'MEDIUM' END, genres FROM g
  UNION ALL SELECT 'modern_share', CASE WHEN modern > 0.75 THEN 'MEDIUM' END, modern FROM n
)
SELECT * FROM v WHERE level IS NOT NULL
UNION ALL
SELECT 'status', CASE WHEN (SELECT count(*) FROM v WHERE level IS NOT NULL) > 0 OR (SELECT n FROM n) = 0 THEN 'FAIL' ELSE 'PASS' END, NULL
