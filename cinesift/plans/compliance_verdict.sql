WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
a AS (
  SELECT 'geographic_bias' AS analysis, severity FROM (WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
vals AS (SELECT coalesce(metadata.origin_country, 'US') AS v FROM items),
c AS (SELECT v, count(*) AS n FROM vals WHERE v IS NOT NULL GROUP BY v),
s AS (SELECT sum(n) AS tot, count(*) AS k, arg_min(v, (-n, v)) AS top_category, max(n) AS top_n,
             coalesce(sum(n) FILTER (WHERE v = 'US'), 0) AS marker_n,
             -sum((n / tot2) * ln(n / tot2)) AS h
      FROM (SELECT *, sum(n) OVER () AS tot2 FROM c)),
r AS (SELECT *, top_n / tot AS top_share, marker_n / tot AS mshare FROM s)
SELECT ['LOW','MEDIUM','HIGH','CRITICAL'][greatest(0, CASE WHEN mshare > 0.7 THEN 1 ELSE 0 END, CASE WHEN mshare > 0.8 THEN 2 ELSE 0 END, CASE WHEN top_share > 0.9 THEN 3 ELSE 0 END, CASE WHEN k < 5 THEN 1 ELSE 0 END) + 1] AS severity, list_sort(list_filter([CASE WHEN mshare > 0.7 THEN 'us_over_representation' END, CASE WHEN top_share > 0.9 THEN 'extreme_concentration' END, CASE WHEN k < 5 THEN 'few_countries' END], lambda x: x IS NOT NULL)) AS flags, top_category, top_share, k, CASE WHEN tot > 0 THEN 0.7 * (CASE WHEN k > 1 THEN h / ln(k) ELSE 0.0 END) + 0.3 * least(1.0, k / 50.0) ELSE 0.0 END AS score FROM r)
  UNION ALL SELECT 'language_bias', severity FROM (WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
vals AS (SELECT coalesce(metadata.original_language, 'en') AS v FROM items),
c AS (SELECT v, count(*) AS n FROM vals WHERE v IS NOT NULL GROUP BY v),
s AS (SELECT sum(n) AS tot, count(*) AS k, arg_min(v, (-n, v)) AS top_category, max(n) AS top_n,
             coalesce(sum(n) FILTER (WHERE v = 'en'), 0) AS marker_n,
             -sum((n / tot2) * ln(n / tot2)) AS h
      FROM (SELECT *, sum(n) OVER () AS tot2 FROM c)),
r AS (SELECT *, top_n / tot AS top_share, marker_n / tot AS mshare FROM s)
SELECT ['LOW','MEDIUM','HIGH','CRITICAL'][greatest(0, CASE WHEN mshare > 0.8 THEN 1 ELSE 0 END, CASE WHEN mshare >= 0.9 THEN 2 ELSE 0 END, CASE WHEN k < 5 THEN 1 ELSE 0 END) + 1] AS severity, list_sort(list_filter([CASE WHEN mshare > 0.8 THEN 'english_dominance' END, CASE WHEN k < 5 THEN 'few_languages' END], lambda x: x IS NOT NULL)) AS flags, top_category, top_share, k, CASE WHEN tot > 0 THEN 0.7 * (CASE WHEN k > 1 THEN h / ln(k) ELSE 0.0 END) + 0.3 * least(1.0, k / 30.0) ELSE 0.0 END AS score FROM r)
  UNION ALL SELECT 'temporal_bias', severity FROM (WITH items AS (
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
FROM s, ds)
  UNION ALL SELECT 'genre_bias', severity FROM (WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
vals AS (SELECT unnest(list_distinct(list_transform(genres, lambda x: trim(x)))) AS v FROM items),
c AS (SELECT v, count(*) AS n FROM vals WHERE v IS NOT NULL GROUP BY v),
s AS (SELECT sum(n) AS tot, count(*) AS k, arg_min(v, (-n, v)) AS top_category, max(n) AS top_n,
             coalesce(sum(n) FILTER (WHERE v = NULL), 0) AS marker_n,
             -sum((n / tot2) * ln(n / tot2)) AS h
      FROM (SELECT *, sum(n) OVER () AS tot2 FROM c)),
r AS (SELECT *, top_n / tot AS top_share, marker_n / tot AS mshare FROM s)
SELECT ['LOW','MEDIUM','HIGH','CRITICAL'][greatest(0, CASE WHEN top_share > 0.5 THEN 1 ELSE 0 END, CASE WHEN k < 5 THEN 1 ELSE 0 END) + 1] AS severity, list_sort(list_filter([CASE WHEN top_share > 0.4 THEN 'genre_concentration' END, CASE WHEN k < 5 THEN 'few_genres' END], lambda x: x IS NOT NULL)) AS flags, top_category, top_share, k, (SELECT CASE WHEN count(*) > 1 THEN 2.0 * sum(i * n) / (count(*) * sum(n)) - (count(*) + 1.0) / count(*) ELSE 0.0 END FROM (SELECT n, row_number() OVER (ORDER BY n, v) AS i FROM c)) AS score FROM r)
  UNION ALL SELECT 'demographic_bias', severity FROM (WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
cg AS (SELECT count(*) AS members, count(lower(trim(m.gender))) AS with_gender,
             count(*) FILTER (WHERE lower(trim(m.gender)) = 'male') AS male,
             count(*) FILTER (WHERE lower(trim(m.gender)) = 'female') AS female
      FROM (SELECT unnest("cast") AS m FROM items)),
jg AS (SELECT trim(m.job) AS job, coalesce(lower(trim(m.gender)), 'unknown') AS gender, count(*) AS n
      FROM (SELECT unnest(crew) AS m FROM items) GROUP BY 1, 2),
dom AS (SELECT coalesce(list_sort(list(lower(job) || '_male_dominated')), []) AS jf FROM (
          SELECT job, sum(n) FILTER (WHERE gender = 'male') / sum(n) AS m FROM jg WHERE job IN ('Director', 'Writer', 'Producer') GROUP BY job)
        WHERE m > 0.8),
r AS (SELECT abs(male - female) / with_gender AS gap, jf FROM cg, dom)
SELECT ['LOW','MEDIUM','HIGH','CRITICAL'][greatest(0, CASE WHEN gap > 0.3 THEN 1 ELSE 0 END, CASE WHEN len(jf) > 0 THEN 2 ELSE 0 END) + 1] AS severity,
       list_sort(list_concat(list_sort(list_filter([CASE WHEN gap > 0.3 THEN 'cast_gender_imbalance' END], lambda x: x IS NOT NULL)), jf)) AS flags, gap
FROM r)
),
w AS (SELECT analysis, severity, CASE severity WHEN 'LOW' THEN 0.1 WHEN 'MEDIUM' THEN 0.3 WHEN 'HIGH' THEN 0.7 ELSE 1.0 END AS weight FROM a)
SELECT * FROM w
UNION ALL
SELECT 'overall', CASE WHEN (SELECT count(*) FROM items) = 0 THEN 'FAIL'
                       WHEN bool_or(severity = 'CRITICAL') THEN 'CRITICAL'
                       WHEN bool_or(severity = 'HIGH') OR avg(weight) > 0.6 THEN 'FAIL'
                       WHEN avg(weight) > 0.3 THEN 'WARNING' ELSE 'PASS' END, avg(weight)
FROM w
