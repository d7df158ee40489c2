WITH items AS (
  SELECT trim(movie_id) AS mid, * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
c AS (SELECT metadata.original_language AS value, count(*) AS n FROM items WHERE metadata.original_language IS NOT NULL GROUP BY 1)
SELECT value, (row_number() OVER (ORDER BY value COLLATE "C") - 1)::INTEGER AS index, n FROM c
