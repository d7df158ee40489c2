WITH rows AS (
  SELECT trim(movie_id) AS movie_id, record_id, submitted_at, release_year, genres, metadata.runtime AS runtime,
    metadata.budget AS budget, metadata.revenue AS revenue,
    trim(regexp_replace(title, '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS title,
    trim(regexp_replace(synopsis, '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS synopsis
  FROM catalog_records WHERE trim(movie_id) <> ''
), usable AS (
  SELECT movie_id, record_id, submitted_at, 'title' AS field
  FROM rows WHERE length(title) BETWEEN 1 AND 500 AND lower(title) NOT IN ('untitled', 'tbd', 'tba', 'unknown', 'n/a')
  UNION ALL SELECT movie_id, record_id, submitted_at, 'synopsis' FROM rows
  WHERE length(synopsis) BETWEEN 50 AND 5000 AND NOT regexp_matches(
    lower(synopsis), 'no overview found|plot unknown|synopsis unavailable|description not available|coming soon')
  UNION ALL SELECT movie_id, record_id, submitted_at, 'release_year' FROM rows WHERE release_year BETWEEN 1895 AND 2030
  UNION ALL SELECT movie_id, record_id, submitted_at, 'genres' FROM rows WHERE len(list_filter(genres, lambda g: trim(g) <> '')) > 0
  UNION ALL SELECT movie_id, record_id, submitted_at, 'runtime' FROM rows WHERE runtime BETWEEN 1 AND 500
  UNION ALL SELECT movie_id, record_id, submitted_at, 'budget' FROM rows WHERE budget > 0
  UNION ALL SELECT movie_id, record_id, submitted_at, 'revenue' FROM rows WHERE revenue > 0
), best AS (
  SELECT movie_id, field, record_id FROM usable
  QUALIFY row_number() OVER (PARTITION BY movie_id, field ORDER BY submitted_at DESC, record_id DESC) = 1
)
SELECT r.movie_id,
  max(r.title) FILTER (WHERE field = 'title') AS title, max(r.synopsis) FILTER (WHERE field = 'synopsis') AS synopsis,
  max(r.release_year) FILTER (WHERE field = 'release_year') AS release_year, max(r.genres) FILTER (WHERE field = 'genres') AS genres,
  max(r.runtime) FILTER (WHERE field = 'runtime') AS runtime, max(r.budget) FILTER (WHERE field = 'budget') AS budget,
  max(r.revenue) FILTER (WHERE field = 'revenue') AS revenue,
  map_from_entries(coalesce(list((field, r.record_id)) FILTER (WHERE field IS NOT NULL), [])) AS origins
FROM rows r LEFT JOIN best b ON b.movie_id = r.movie_id AND b.record_id = r.record_id
GROUP BY r.movie_id
