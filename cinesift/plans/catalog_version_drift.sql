WITH versions(version, taken) AS (
  VALUES ('before', TIMESTAMPTZ '2025-01-01 00:00:00+00'), ('after', TIMESTAMPTZ '2026-01-01 00:00:00+00')
), items AS (
  SELECT version, r.* FROM catalog_records r JOIN versions ON submitted_at <= taken WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY version, trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
), dims AS (
  SELECT version, 'genre' AS dimension, g AS category
  FROM (SELECT version, unnest(list_distinct(list_transform(genres, lambda x: trim(x)))) AS g FROM items) WHERE g IS NOT NULL
  UNION ALL SELECT version, 'language', coalesce(metadata.original_language, 'en') FROM items
  UNION ALL SELECT version, 'country', coalesce(metadata.origin_country, 'US') FROM items
  UNION ALL SELECT version, 'decade', CAST(CAST(floor(release_year / 10) * 10 AS BIGINT) AS VARCHAR) || 's' FROM items WHERE release_year IS NOT NULL
), counts AS (
  SELECT dimension, category, count(*) FILTER (WHERE version = 'before') AS n_before, count(*) FILTER (WHERE version = 'after') AS n_after
  FROM dims GROUP BY ALL
), shares AS (
  SELECT *, CASE WHEN sum(n_before) OVER w > 0 THEN n_before / sum(n_before) OVER w ELSE 0 END AS share_before,
    CASE WHEN sum(n_after) OVER w > 0 THEN n_after / sum(n_after) OVER w ELSE 0 END AS share_after
  FROM counts WINDOW w AS (PARTITION BY dimension)
)
SELECT *, sum(abs(share_after - share_before)) OVER (PARTITION BY dimension) / 2 AS shift FROM shares
