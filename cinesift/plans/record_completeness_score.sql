SELECT record_id,
  ((CASE WHEN coalesce(length(trim(title)), 0) > 1 THEN 1.0 ELSE 0.0 END)
   + least(1.0, coalesce(length(synopsis), 0) / 200)
   + least(1.0, len(coalesce("cast", [])) / 8)
   + CASE WHEN metadata IS NULL THEN 0.0 ELSE ((metadata.budget IS NOT NULL)::INT + (metadata.revenue IS NOT NULL)::INT
       + (metadata.runtime IS NOT NULL)::INT + (metadata.imdb_id IS NOT NULL)::INT + (metadata.tmdb_id IS NOT NULL)::INT) / 5 END
   + least(1.0, greatest(0.0, coalesce(ratings.count, 0) / 100))) / 5 AS score
FROM catalog_records
