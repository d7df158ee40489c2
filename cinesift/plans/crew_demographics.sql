WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
jg AS (SELECT trim(m.job) AS job, coalesce(lower(trim(m.gender)), 'unknown') AS gender, count(*) AS n
      FROM (SELECT unnest(crew) AS m FROM items) GROUP BY 1, 2)
SELECT job, gender, n, n / sum(n) OVER (PARTITION BY job) AS share,
       coalesce(job IN ('Director', 'Writer', 'Producer')
         AND sum(CASE WHEN gender = 'male' THEN n ELSE 0 END) OVER (PARTITION BY job) / sum(n) OVER (PARTITION BY job) > 0.8, false) AS dominated
FROM jg
