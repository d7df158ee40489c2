WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
y AS (SELECT release_year AS y FROM items WHERE release_year IS NOT NULL),
dec AS (SELECT CAST(CAST(floor(y / 10) * 10 AS BIGINT) AS VARCHAR) || 's' AS label, count(*) / (SELECT count(*) FROM y) AS share FROM y GROUP BY 1)
SELECT min(y) AS min_year, max(y) AS max_year, max(y) - min(y) AS span, avg(y) AS mean,
       quantile_cont(y, 0.5) AS median, stddev_pop(y) AS std,
       count(*) FILTER (WHERE y >= 2000) / count(*) AS modern_share,
       count(*) FILTER (WHERE y >= 2000) / count(*) > 0.7 AS modern_biased,
       (SELECT map_from_entries(list((label, share))) FROM dec) AS decades
FROM y
