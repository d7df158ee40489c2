WITH f AS (
  SELECT record_id, metadata IS NOT NULL AS has, metadata.tmdb_id AS t, metadata.imdb_id AS i, metadata.popularity AS p,
         metadata.budget AS b, metadata.revenue AS r, len(coalesce("cast", [])) AS nc,
         len(list_filter(coalesce("cast", []), lambda m: coalesce(length(trim(m.name)), 0) > 0)) AS named,
         len(list_filter(coalesce(genres, []), lambda g: lower(trim(g)) IN ('unknown', 'other', 'none'))) AS ph
  FROM catalog_records
)
SELECT record_id, 'tmdb_missing' AS "check" FROM f WHERE NOT has OR t IS NULL OR t <= 0
UNION ALL
SELECT record_id, 'imdb_format' FROM f WHERE has AND i IS NOT NULL AND (NOT starts_with(i, 'tt') OR length(i) < 9)
UNION ALL
SELECT record_id, 'popularity_range' FROM f WHERE has AND (p < 0 OR p > 10000)
UNION ALL
SELECT record_id, 'money_ratio' FROM f WHERE has AND b > 0 AND r > 0 AND (r / b > 100 OR r / b < 0.01)
UNION ALL
SELECT record_id, 'cast_unnamed' FROM f WHERE nc > 0 AND named / nc < 0.9
UNION ALL
SELECT record_id, 'placeholder_genre' FROM f WHERE ph > 0
