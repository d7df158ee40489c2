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
counts AS (SELECT dimension, category, count(*) AS n FROM dims GROUP BY ALL),
stats AS (
  SELECT dimension, sum(n) AS n_instances, count(*) AS k,
         -sum((n / tot) * ln(n / tot)) AS h,
         sum(n * (n - 1)) AS pairs,
         sum(i * n) AS ix
  FROM (SELECT dimension, n, sum(n) OVER (PARTITION BY dimension) AS tot,
               row_number() OVER (PARTITION BY dimension ORDER BY n, category) AS i FROM counts)
  GROUP BY dimension
),
d(dimension) AS (VALUES ('genre'), ('language'), ('country'), ('decade')),
full_stats AS (
  SELECT d.dimension, coalesce(n_instances, 0)::BIGINT AS n_instances, coalesce(k, 0)::BIGINT AS k,
         CASE WHEN k > 1 THEN h ELSE 0.0 END AS shannon,
         CASE WHEN n_instances > 1 THEN 1 - pairs / (n_instances * (n_instances - 1.0)) ELSE 0.0 END AS simpson,
         CASE WHEN k > 1 THEN 2.0 * ix / (k * n_instances) - (k + 1.0) / k ELSE 0.0 END AS gini,
         CASE WHEN k > 1 THEN (k + 1.0 - 2.0 * ix) / (k * n_instances) ELSE 0.0 END AS legacy_gini,
         CASE WHEN k > 1 THEN h / ln(k) ELSE 0.0 END AS evenness,
         CASE WHEN coalesce(n_instances, 0) > 0 THEN least(1.0, k / (CASE d.dimension WHEN 'country' THEN 50.0 WHEN 'language' THEN 30.0 WHEN 'genre' THEN 20.0 ELSE 15.0 END)) ELSE 0.0 END AS richness
  FROM d LEFT JOIN stats USING (dimension)
)
SELECT dimension, k, gini FROM full_stats
