WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
)
SELECT CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade, count(*) AS n, avg(ratings.average) AS mean_rating
FROM items
WHERE ratings.average IS NOT NULL AND floor(release_year / 10) * 10 BETWEEN 1970 AND 2020
GROUP BY 1 HAVING count(*) >= 5
