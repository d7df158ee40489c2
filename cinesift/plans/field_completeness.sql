WITH f AS (
  SELECT 'title' AS field, title IS NOT NULL AND trim(title) <> '' AS p FROM catalog_records
  UNION ALL SELECT 'synopsis', synopsis IS NOT NULL AND trim(synopsis) <> '' FROM catalog_records
  UNION ALL SELECT 'release_date', release_date IS NOT NULL AND trim(release_date) <> '' FROM catalog_records
  UNION ALL SELECT 'release_year', release_year IS NOT NULL FROM catalog_records
  UNION ALL SELECT 'genres', genres IS NOT NULL AND len(genres) > 0 FROM catalog_records
  UNION ALL SELECT 'cast', "cast" IS NOT NULL AND len("cast") > 0 FROM catalog_records
  UNION ALL SELECT 'crew', crew IS NOT NULL AND len(crew) > 0 FROM catalog_records
  UNION ALL SELECT 'ratings.distribution', ratings.distribution IS NOT NULL AND cardinality(ratings.distribution) > 0 FROM catalog_records
  UNION ALL SELECT 'metadata', metadata IS NOT NULL FROM catalog_records
  UNION ALL SELECT 'metadata.tmdb_id', metadata.tmdb_id IS NOT NULL FROM catalog_records
  UNION ALL SELECT 'metadata.imdb_id', metadata.imdb_id IS NOT NULL AND trim(metadata.imdb_id) <> '' FROM catalog_records
  UNION ALL SELECT 'metadata.budget', metadata.budget IS NOT NULL FROM catalog_records
  UNION ALL SELECT 'metadata.revenue', metadata.revenue IS NOT NULL FROM catalog_records
  UNION ALL SELECT 'metadata.runtime', metadata.runtime IS NOT NULL FROM catalog_records
  UNION ALL SELECT 'metadata.keywords', metadata.keywords IS NOT NULL AND len(metadata.keywords) > 0 FROM catalog_records
)
SELECT field,
  CAST(coalesce(sum(CASE WHEN coalesce(p, false) THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_present,
  coalesce(sum(CASE WHEN coalesce(p, false) THEN 1 ELSE 0 END), 0) / nullif(count(*), 0) AS completeness
FROM f GROUP BY field
