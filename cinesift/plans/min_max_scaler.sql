WITH items AS (
  SELECT trim(movie_id) AS mid, * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
long AS (
  SELECT mid AS movie_id, 'runtime' AS feature, CAST(metadata.runtime AS DOUBLE) AS x FROM items
  UNION ALL SELECT mid AS movie_id, 'budget' AS feature, CAST(metadata.budget AS DOUBLE) AS x FROM items
  UNION ALL SELECT mid AS movie_id, 'revenue' AS feature, CAST(metadata.revenue AS DOUBLE) AS x FROM items
  UNION ALL SELECT mid AS movie_id, 'rating' AS feature, CAST(ratings.average AS DOUBLE) AS x FROM items
  UNION ALL SELECT mid AS movie_id, 'votes' AS feature, CAST(ratings.count AS DOUBLE) AS x FROM items
  UNION ALL SELECT mid AS movie_id, 'popularity' AS feature, CAST(metadata.popularity AS DOUBLE) AS x FROM items
  UNION ALL SELECT mid AS movie_id, 'n_cast' AS feature, CAST(len("cast") AS DOUBLE) AS x FROM items
  UNION ALL SELECT mid AS movie_id, 'n_crew' AS feature, CAST(len(crew) AS DOUBLE) AS x FROM items
),
p AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM long GROUP BY feature)
SELECT movie_id, feature, CASE WHEN x IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END AS value FROM long JOIN p USING (feature)
