WITH items AS (
  SELECT trim(movie_id) AS mid, * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
cats AS (SELECT DISTINCT metadata.content_rating AS category FROM items WHERE metadata.content_rating IS NOT NULL)
SELECT mid AS movie_id, category, CASE WHEN metadata.content_rating = category THEN 1.0 ELSE 0.0 END AS value
FROM items, cats
