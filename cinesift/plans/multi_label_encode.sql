WITH items AS (
  SELECT trim(movie_id) AS movie_id, metadata.keywords AS labels FROM catalog_records WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
), used AS (
  SELECT DISTINCT movie_id, label FROM (SELECT movie_id, unnest(labels) AS label FROM items) WHERE label IS NOT NULL
), fitted AS (
  SELECT label, (row_number() OVER (ORDER BY label) - 1)::int AS i FROM (SELECT DISTINCT label FROM used)
), encoded AS (
  SELECT movie_id, list(i ORDER BY i) AS indices FROM used JOIN fitted USING (label) GROUP BY movie_id
)
SELECT movie_id, coalesce(indices, []) AS indices, (SELECT count(*) FROM fitted) AS n_values FROM items LEFT JOIN encoded USING (movie_id)
