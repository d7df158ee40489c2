WITH items AS (
  SELECT trim(movie_id) AS mid, * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
r AS (
  SELECT 'budget' AS feature_a, 'n_cast' AS feature_b, corr(CAST(metadata.budget AS DOUBLE), CAST(len("cast") AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'budget' AS feature_a, 'n_crew' AS feature_b, corr(CAST(metadata.budget AS DOUBLE), CAST(len(crew) AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'budget' AS feature_a, 'popularity' AS feature_b, corr(CAST(metadata.budget AS DOUBLE), CAST(metadata.popularity AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'budget' AS feature_a, 'rating' AS feature_b, corr(CAST(metadata.budget AS DOUBLE), CAST(ratings.average AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'budget' AS feature_a, 'revenue' AS feature_b, corr(CAST(metadata.budget AS DOUBLE), CAST(metadata.revenue AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'budget' AS feature_a, 'runtime' AS feature_b, corr(CAST(metadata.budget AS DOUBLE), CAST(metadata.runtime AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'budget' AS feature_a, 'votes' AS feature_b, corr(CAST(metadata.budget AS DOUBLE), CAST(ratings.count AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'n_cast' AS feature_a, 'n_crew' AS feature_b, corr(CAST(len("cast") AS DOUBLE), CAST(len(crew) AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'n_cast' AS feature_a, 'popularity' AS feature_b, corr(CAST(len("cast") AS DOUBLE), CAST(metadata.popularity AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'n_cast' AS feature_a, 'rating' AS feature_b, corr(CAST(len("cast") AS DOUBLE), CAST(ratings.average AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'n_cast' AS feature_a, 'revenue' AS feature_b, corr(CAST(len("cast") AS DOUBLE), CAST(metadata.revenue AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'n_cast' AS feature_a, 'runtime' AS feature_b, corr(CAST(len("cast") AS DOUBLE), CAST(metadata.runtime AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'n_cast' AS feature_a, 'votes' AS feature_b, corr(CAST(len("cast") AS DOUBLE), CAST(ratings.count AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'n_crew' AS feature_a, 'popularity' AS feature_b, corr(CAST(len(crew) AS DOUBLE), CAST(metadata.popularity AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'n_crew' AS feature_a, 'rating' AS feature_b, corr(CAST(len(crew) AS DOUBLE), CAST(ratings.average AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'n_crew' AS feature_a, 'revenue' AS feature_b, corr(CAST(len(crew) AS DOUBLE), CAST(metadata.revenue AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'n_crew' AS feature_a, 'runtime' AS feature_b, corr(CAST(len(crew) AS DOUBLE), CAST(metadata.runtime AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'n_crew' AS feature_a, 'votes' AS feature_b, corr(CAST(len(crew) AS DOUBLE), CAST(ratings.count AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'popularity' AS feature_a, 'rating' AS feature_b, corr(CAST(metadata.popularity AS DOUBLE), CAST(ratings.average AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'popularity' AS feature_a, 'revenue' AS feature_b, corr(CAST(metadata.popularity AS DOUBLE), CAST(metadata.revenue AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'popularity' AS feature_a, 'runtime' AS feature_b, corr(CAST(metadata.popularity AS DOUBLE), CAST(metadata.runtime AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'popularity' AS feature_a, 'votes' AS feature_b, corr(CAST(metadata.popularity AS DOUBLE), CAST(ratings.count AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'rating' AS feature_a, 'revenue' AS feature_b, corr(CAST(ratings.average AS DOUBLE), CAST(metadata.revenue AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'rating' AS feature_a, 'runtime' AS feature_b, corr(CAST(ratings.average AS DOUBLE), CAST(metadata.runtime AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'rating' AS feature_a, 'votes' AS feature_b, corr(CAST(ratings.average AS DOUBLE), CAST(ratings.count AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'revenue' AS feature_a, 'runtime' AS feature_b, corr(CAST(metadata.revenue AS DOUBLE), CAST(metadata.runtime AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'revenue' AS feature_a, 'votes' AS feature_b, corr(CAST(metadata.revenue AS DOUBLE), CAST(ratings.count AS DOUBLE)) AS r FROM items
  UNION ALL SELECT 'runtime' AS feature_a, 'votes' AS feature_b, corr(CAST(metadata.runtime AS DOUBLE), CAST(ratings.count AS DOUBLE)) AS r FROM items
)
SELECT feature_a, feature_b, r FROM r WHERE abs(r) > 0.9 AND NOT isnan(r)
