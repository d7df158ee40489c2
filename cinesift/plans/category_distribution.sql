WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
dims AS (
  SELECT 'genre' AS dimension, g AS category
  FROM (SELECT unnest(list_distinct(list_transform(genres, lambda x: trim(x)))) AS g FROM items) WHERE g IS NOT NULL
  UNION ALL SELECT 'language', coalesce(metadata.original_language, 'en') FROM items
  UNION ALL SELECT 'country', coalesce(metadata.origin_country, 'US') FROM items
  UNION ALL SELECT 'decade', CAST(CAST(floor(release_year / 10) * 10 AS BIGINT) AS VARCHAR) || 's' FROM items WHERE release_year IS NOT NULL
),
counts AS (SELECT dimension, category, count(*) AS n FROM dims GROUP BY ALL)
SELECT dimension, category, n,
       n / sum(n) OVER (PARTITION BY dimension) AS share,
       n / (SELECT count(*) FROM items) AS items_share
FROM counts
