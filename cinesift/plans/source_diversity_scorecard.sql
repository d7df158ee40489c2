WITH items AS (
  SELECT * FROM catalog_records WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY source, trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
), dims AS (
  SELECT source, 'genre' AS dimension, g AS category
  FROM (SELECT source, unnest(list_distinct(list_transform(genres, lambda x: trim(x)))) AS g FROM items) WHERE g IS NOT NULL
  UNION ALL SELECT source, 'language', coalesce(metadata.original_language, 'en') FROM items
  UNION ALL SELECT source, 'country', coalesce(metadata.origin_country, 'US') FROM items
  UNION ALL SELECT source, 'decade', CAST(CAST(floor(release_year / 10) * 10 AS BIGINT) AS VARCHAR) || 's' FROM items WHERE release_year IS NOT NULL
), counts AS (
  SELECT source, dimension, category, count(*) AS n FROM dims GROUP BY ALL
), stats AS (
  SELECT source, dimension, count(*) AS k, -sum(n / total * ln(n / total)) AS h
  FROM (SELECT *, sum(n) OVER (PARTITION BY source, dimension) AS total FROM counts) GROUP BY ALL
), scores AS (
  SELECT source, dimension, 0.7 * CASE WHEN k > 1 THEN h / ln(k) ELSE 0 END
    + 0.3 * least(1.0, k / CASE dimension WHEN 'country' THEN 50.0 WHEN 'language' THEN 30.0 WHEN 'genre' THEN 20.0 ELSE 15.0 END) AS score
  FROM stats
), sources AS (
  SELECT source, (SELECT count(*) FROM items i WHERE i.source = s.source) AS n_items,
    coalesce(max(score) FILTER (WHERE dimension = 'genre'), 0) AS genre_score,
    coalesce(max(score) FILTER (WHERE dimension = 'country'), 0) AS country_score,
    coalesce(max(score) FILTER (WHERE dimension = 'language'), 0) AS language_score,
    coalesce(max(score) FILTER (WHERE dimension = 'decade'), 0) AS decade_score
  FROM scores s GROUP BY source
), biased AS (
  SELECT *, CASE WHEN greatest(genre_score, country_score, language_score, decade_score) = 0 THEN 0
    ELSE 1 - (genre_score + country_score + language_score + decade_score) / 4 END AS bias_score
  FROM sources
)
SELECT *, CASE WHEN bias_score > 0.8 THEN 'HIGH' WHEN bias_score > 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS level FROM biased
