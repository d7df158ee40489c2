WITH items AS (
  SELECT trim(movie_id) AS mid, * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
b AS (SELECT mid, coalesce(ratings.average, 0.0) AS a, ln(1 + greatest(coalesce(ratings.count, 0), 0)) AS l FROM items),
c AS (SELECT *, a * l AS p FROM b),
s AS (SELECT avg(a) AS ma, stddev_pop(a) AS sa, avg(l) AS ml, stddev_pop(l) AS sl, avg(p) AS mp, stddev_pop(p) AS sp FROM c)
SELECT mid AS movie_id,
       (a - ma) / CASE WHEN sa = 0 THEN 1.0 ELSE sa END AS avg_std,
       (l - ml) / CASE WHEN sl = 0 THEN 1.0 ELSE sl END AS logcount_std,
       (p - mp) / CASE WHEN sp = 0 THEN 1.0 ELSE sp END AS product_std,
       CASE WHEN a >= 8 THEN 1.0 ELSE 0.0 END AS band_high,
       CASE WHEN a >= 6 AND a < 8 THEN 1.0 ELSE 0.0 END AS band_mid,
       CASE WHEN a < 6 THEN 1.0 ELSE 0.0 END AS band_low
FROM c, s
