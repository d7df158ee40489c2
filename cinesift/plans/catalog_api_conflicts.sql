WITH items AS (
  SELECT trim(movie_id) AS mid, * FROM catalog_records WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
), films AS (
  SELECT * FROM film_details QUALIFY row_number() OVER (PARTITION BY api_id ORDER BY fetched_at DESC) = 1
), pairs AS (
  SELECT mid, i.title, i.release_year, i.genres, i.metadata AS m, f AS f
  FROM items i LEFT JOIN films f ON f.api_id = i.metadata.tmdb_id WHERE i.metadata.tmdb_id > 0
), fields AS (
  SELECT mid, 'title' AS field, trim(title) AS c, trim(f.title) AS a, f FROM pairs
  UNION ALL SELECT mid, 'imdb_id', trim(m.imdb_id), trim(f.imdb_id), f FROM pairs
  UNION ALL SELECT mid, 'language', trim(m.original_language), trim(f.original_language), f FROM pairs
  UNION ALL SELECT mid, 'country', trim(m.origin_country), trim(f.origin_country[1]), f FROM pairs
  UNION ALL SELECT mid, 'release_year', CASE WHEN release_year > 0 THEN release_year::VARCHAR END,
    CASE WHEN TRY_CAST(split_part(f.release_date, '-', 1) AS INT) > 0 THEN TRY_CAST(split_part(f.release_date, '-', 1) AS INT)::VARCHAR END, f FROM pairs
  UNION ALL SELECT mid, 'runtime', CASE WHEN m.runtime > 0 THEN m.runtime::VARCHAR END, CASE WHEN f.runtime > 0 THEN f.runtime::VARCHAR END, f FROM pairs
  UNION ALL SELECT mid, 'budget', CASE WHEN m.budget > 0 THEN m.budget::VARCHAR END, CASE WHEN f.budget > 0 THEN f.budget::VARCHAR END, f FROM pairs
  UNION ALL SELECT mid, 'revenue', CASE WHEN m.revenue > 0 THEN m.revenue::VARCHAR END, CASE WHEN f.revenue > 0 THEN f.revenue::VARCHAR END, f FROM pairs
  UNION ALL SELECT mid, 'genres',
    array_to_string(list_sort(list_distinct(list_filter(list_transform(genres, lambda g: trim(g)), lambda g: g <> ''))), ', '),
    array_to_string(list_sort(list_distinct(list_filter(list_transform(f.genres, lambda g: trim(g.name)), lambda g: g <> ''))), ', '), f FROM pairs
), compared AS (
  SELECT mid AS movie_id, field, nullif(c, '') AS catalog_value, nullif(a, '') AS api_value FROM fields WHERE f.api_id IS NOT NULL
)
SELECT *, CASE WHEN api_value IS NULL THEN 'catalog_only' WHEN catalog_value IS NULL THEN 'api_only' ELSE 'differs' END AS finding
FROM compared WHERE catalog_value IS DISTINCT FROM api_value
UNION ALL SELECT mid, 'film', NULL, NULL, 'catalog_only' FROM pairs WHERE f.api_id IS NULL
