WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
genre_rows AS (
  SELECT g FROM (SELECT unnest(list_distinct(list_transform(genres, lambda x: trim(x)))) AS g FROM items) WHERE g IS NOT NULL
),
gc AS (SELECT g, count(*) AS n FROM genre_rows GROUP BY g),
tot AS (SELECT sum(n) AS t, count(*) AS k FROM gc),
ranked AS (SELECT n, row_number() OVER (ORDER BY n, g) AS i FROM gc)
SELECT (SELECT count(*) FROM items) AS n_items,
       coalesce((SELECT t FROM tot), 0)::BIGINT AS instances,
       (SELECT k FROM tot) AS unique_genres,
       coalesce((SELECT t FROM tot), 0) / (SELECT count(*) FROM items) AS avg_per_item,
       coalesce((SELECT list_sort(list(g)) FROM gc WHERE n / (SELECT t FROM tot) < 0.01), []) AS rare,
       CASE WHEN (SELECT k FROM tot) > 1 THEN (SELECT -sum((n / t) * ln(n / t)) FROM gc, tot) ELSE 0.0 END AS shannon,
       CASE WHEN (SELECT k FROM tot) > 1 THEN (SELECT (k + 1.0 - 2.0 * sum(i * n)) / (k * t) FROM ranked, tot GROUP BY k, t) ELSE 0.0 END AS legacy_gini
