WITH items AS (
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
SELECT ['LOW','MEDIUM','HIGH','CRITICAL'][greatest(0, CASE WHEN mshare > 0.7 THEN 1 ELSE 0 END, CASE WHEN mshare > 0.8 THEN 2 ELSE 0 END, CASE WHEN top_share > 0.9 THEN 3 ELSE 0 END, CASE WHEN k < 5 THEN 1 ELSE 0 END) + 1] AS severity, list_sort(list_filter([CASE WHEN mshare > 0.7 THEN 'us_over_representation' END, CASE WHEN top_share > 0.9 THEN 'extreme_concentration' END, CASE WHEN k < 5 THEN 'few_countries' END], lambda x: x IS NOT NULL)) AS flags, top_category, top_share, k, CASE WHEN tot > 0 THEN 0.7 * (CASE WHEN k > 1 THEN h / ln(k) ELSE 0.0 END) + 0.3 * least(1.0, k / 50.0) ELSE 0.0 END AS score FROM r
