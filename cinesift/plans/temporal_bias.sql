WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
y AS (SELECT release_year AS y FROM items WHERE release_year IS NOT NULL),
s AS (SELECT count(*) AS n, min(y) AS lo, max(y) AS hi, count(*) FILTER (WHERE y >= 2000) / count(*) AS modern,
             count(*) FILTER (WHERE y >= 2026 - 5) / count(*) AS recent, stddev_samp(y) AS sd FROM y),
d AS (SELECT CAST(CAST(floor(y / 10) * 10 AS BIGINT) AS VARCHAR) || 's' AS d, count(*) AS c FROM y GROUP BY 1),
ds AS (SELECT arg_min(d, (-c, d)) AS top_category, max(c) AS top_c, count(*) AS k FROM d)
SELECT ['LOW','MEDIUM','HIGH','CRITICAL'][greatest(0, CASE WHEN modern > 0.75 THEN 1 ELSE 0 END, CASE WHEN recent >= 0.9 THEN 2 ELSE 0 END, CASE WHEN hi - lo < 20 THEN 1 ELSE 0 END) + 1] AS severity, list_sort(list_filter([CASE WHEN modern > 0.75 THEN 'modern_bias' END, CASE WHEN recent >= 0.9 THEN 'recent_concentration' END, CASE WHEN hi - lo < 20 THEN 'narrow_range' END], lambda x: x IS NOT NULL)) AS flags,
       top_category, top_c / n AS top_share, k, CASE WHEN n > 1 THEN sd ELSE 0.0 END AS score
FROM s, ds
