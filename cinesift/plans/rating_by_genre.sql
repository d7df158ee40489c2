WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
gr AS (SELECT unnest(list_distinct(list_transform(genres, lambda x: trim(x)))) AS genre, ratings.average AS a FROM items)
SELECT genre, count(*) AS n, avg(a) AS mean_rating FROM gr WHERE genre IS NOT NULL GROUP BY genre HAVING count(*) >= 10
