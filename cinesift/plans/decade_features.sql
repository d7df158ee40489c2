WITH items AS (
  SELECT trim(movie_id) AS mid, * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
d AS (SELECT mid, CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade FROM items WHERE release_year IS NOT NULL),
s AS (SELECT avg(decade) AS m, CASE WHEN stddev_pop(decade) = 0 THEN 1.0 ELSE stddev_pop(decade) END AS sd FROM d)
SELECT mid AS movie_id,
       CASE WHEN decade < 1950 THEN 1.0 ELSE 0.0 END AS era_pre1950,
       CASE WHEN decade >= 1950 AND decade < 1980 THEN 1.0 ELSE 0.0 END AS era_1950_1979,
       CASE WHEN decade >= 1980 AND decade < 2000 THEN 1.0 ELSE 0.0 END AS era_1980_1999,
       CASE WHEN decade >= 2000 THEN 1.0 ELSE 0.0 END AS era_2000_plus,
       (decade - m) / sd AS decade_std
FROM d, s
