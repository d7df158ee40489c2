WITH rows AS (
  SELECT date_trunc('month', submitted_at AT TIME ZONE 'UTC')::DATE AS month,
         list_distinct(list_transform(genres, lambda x: trim(x))) AS g
  FROM catalog_records
),
subs AS (SELECT month, count(*) AS submissions FROM rows GROUP BY 1),
gc AS (SELECT month, genre, count(*) AS n FROM (SELECT month, unnest(g) AS genre FROM rows) WHERE genre IS NOT NULL GROUP BY 1, 2),
per AS (
  SELECT month, sum(n) AS instances, count(*) AS k,
         -sum((n / tot) * ln(n / tot)) AS h,
         arg_min(genre, (-n, genre)) AS top_genre
  FROM (SELECT *, sum(n) OVER (PARTITION BY month) AS tot FROM gc) GROUP BY month
)
SELECT month, submissions, coalesce(instances, 0)::BIGINT AS instances, coalesce(k, 0)::BIGINT AS k,
       CASE WHEN k > 1 THEN h ELSE 0.0 END AS shannon, top_genre
FROM subs LEFT JOIN per USING (month)
