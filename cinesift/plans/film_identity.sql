WITH RECURSIVE ids AS (
  SELECT record_id, nullif(trim(movie_id), '') AS movie_id,
    CASE WHEN metadata.tmdb_id > 0 THEN metadata.tmdb_id END AS tmdb_id,
    CASE WHEN regexp_full_match(metadata.imdb_id, 'tt[0-9]{7,8}') THEN metadata.imdb_id END AS imdb_id
  FROM catalog_records
), links AS (
  SELECT a.record_id AS a, b.record_id AS b FROM ids a JOIN ids b ON a.movie_id = b.movie_id
  UNION SELECT a.record_id, b.record_id FROM ids a JOIN ids b ON a.tmdb_id = b.tmdb_id
  UNION SELECT a.record_id, b.record_id FROM ids a JOIN ids b ON a.imdb_id = b.imdb_id
), reached(record_id, other) AS (
  SELECT record_id, record_id FROM ids
  UNION SELECT reached.record_id, links.b FROM reached JOIN links ON links.a = reached.other
), films AS (
  SELECT record_id, min(other) AS film_key FROM reached GROUP BY record_id
), kinds AS (
  SELECT film_key, count(*) AS n_records, count(DISTINCT imdb_id) AS imdb, count(DISTINCT movie_id) AS movie, count(DISTINCT tmdb_id) AS tmdb
  FROM films JOIN ids USING (record_id) GROUP BY film_key
)
SELECT record_id, film_key, n_records,
  list_filter([CASE WHEN imdb > 1 THEN 'imdb_id' END, CASE WHEN movie > 1 THEN 'movie_id' END, CASE WHEN tmdb > 1 THEN 'tmdb_id' END],
              lambda kind: kind IS NOT NULL) AS conflicts
FROM films JOIN kinds USING (film_key)
