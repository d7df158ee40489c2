WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
v AS (SELECT CAST(ratings.average AS DOUBLE) AS x FROM items WHERE ratings.average IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
binned AS (
  SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / ((hi - lo) / 20)), 19) END::INTEGER AS bin, count(*) AS n
  FROM v, b GROUP BY 1)
SELECT r.bin::INTEGER AS bin, lo + r.bin * ((hi - lo) / 20) AS bin_start, lo + (r.bin + 1) * ((hi - lo) / 20) AS bin_end,
       coalesce(n, 0)::BIGINT AS n
FROM (SELECT range AS bin FROM range(20)) r CROSS JOIN b LEFT JOIN binned USING (bin)
