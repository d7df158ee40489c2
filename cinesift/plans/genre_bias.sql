WITH items AS (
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
SELECT ['LOW','MEDIUM','HIGH','CRITICAL'][greatest(0, CASE WHEN top_share > 0.5 THEN 1 ELSE 0 END, CASE WHEN k < 5 THEN 1 ELSE 0 END) + 1] AS severity, list_sort(list_filter([CASE WHEN top_share > 0.4 THEN 'genre_concentration' END, CASE WHEN k < 5 THEN 'few_genres' END], lambda x: x IS NOT NULL)) AS flags, top_category, top_share, k, (SELECT CASE WHEN count(*) > 1 THEN 2.0 * sum(i * n) / (count(*) * sum(n)) - (count(*) + 1.0) / count(*) ELSE 0.0 END FROM (SELECT n, row_number() OVER (ORDER BY n, v) AS i FROM c)) AS score FROM r
