WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
)
SELECT avg(ratings.average) AS avg_mean, quantile_cont(ratings.average, 0.5) AS avg_median,
       stddev_pop(ratings.average) AS avg_std, min(ratings.average) AS avg_min, max(ratings.average) AS avg_max,
       avg(ratings.count) AS count_mean, quantile_cont(ratings.count, 0.5)::DOUBLE AS count_median,
       stddev_pop(ratings.count) AS count_std, sum(ratings.count)::BIGINT AS count_total
FROM items
