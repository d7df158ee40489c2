WITH items AS (
  SELECT trim(movie_id) AS mid, * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
r AS (SELECT mid, metadata.runtime AS r FROM items),
f AS (SELECT coalesce(quantile_cont(r, 0.5) FILTER (WHERE r > 0), 120.0) AS fill FROM r),
v AS (SELECT mid, r IS NOT NULL AND r <> 0 AS has, CASE WHEN r IS NOT NULL AND r <> 0 THEN r::DOUBLE ELSE fill END AS v FROM r, f),
s AS (SELECT avg(v) AS m, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS sd FROM v)
SELECT mid AS movie_id, CASE WHEN has THEN 1.0 ELSE 0.0 END AS has_runtime,
       CASE WHEN v < 90 THEN 1.0 ELSE 0.0 END AS rt_short,
       CASE WHEN v >= 90 AND v < 120 THEN 1.0 ELSE 0.0 END AS rt_medium,
       CASE WHEN v >= 120 AND v < 180 THEN 1.0 ELSE 0.0 END AS rt_long,
       CASE WHEN v >= 180 THEN 1.0 ELSE 0.0 END AS rt_very_long,
       (v - m) / sd AS runtime_std
FROM v, s
