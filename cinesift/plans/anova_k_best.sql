WITH items AS (
  SELECT trim(movie_id) AS mid, * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
lab AS (SELECT *, CASE WHEN ratings.average >= 8 THEN 'high' WHEN ratings.average >= 6 THEN 'mid' ELSE 'low' END AS label FROM items WHERE ratings.average IS NOT NULL),
long AS (
  SELECT label, 'runtime' AS feature, coalesce(CAST(metadata.runtime AS DOUBLE), 0.0) AS x FROM lab
  UNION ALL SELECT label, 'budget' AS feature, coalesce(CAST(metadata.budget AS DOUBLE), 0.0) AS x FROM lab
  UNION ALL SELECT label, 'revenue' AS feature, coalesce(CAST(metadata.revenue AS DOUBLE), 0.0) AS x FROM lab
  UNION ALL SELECT label, 'rating' AS feature, coalesce(CAST(ratings.average AS DOUBLE), 0.0) AS x FROM lab
  UNION ALL SELECT label, 'votes' AS feature, coalesce(CAST(ratings.count AS DOUBLE), 0.0) AS x FROM lab
  UNION ALL SELECT label, 'popularity' AS feature, coalesce(CAST(metadata.popularity AS DOUBLE), 0.0) AS x FROM lab
  UNION ALL SELECT label, 'n_cast' AS feature, coalesce(CAST(len("cast") AS DOUBLE), 0.0) AS x FROM lab
  UNION ALL SELECT label, 'n_crew' AS feature, coalesce(CAST(len(crew) AS DOUBLE), 0.0) AS x FROM lab
),
g AS (SELECT feature, label, count(*) AS n, avg(x) AS mg, sum((x - 0) * (x - 0)) AS ss, sum(x) AS s FROM long GROUP BY ALL),
t AS (SELECT feature, sum(n) AS tn, sum(s) / sum(n) AS grand, count(*) AS k FROM g GROUP BY feature),
mm AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM long GROUP BY feature),
w AS (
  SELECT g.feature, sum(n * (mg - grand) * (mg - grand)) AS ssb, sum(ss - n * mg * mg) AS ssw, any_value(tn) AS tn, any_value(k) AS k
  FROM g JOIN t USING (feature) GROUP BY g.feature
),
f AS (
  SELECT feature, CASE WHEN lo <> hi AND k > 1 AND tn > k AND ssw <> 0 THEN (ssb / (k - 1)) / (ssw / (tn - k)) END AS f_stat
  FROM w JOIN mm USING (feature)
)
SELECT feature, f_stat, row_number() OVER (ORDER BY f_stat DESC NULLS LAST, feature)::INTEGER AS rank,
       row_number() OVER (ORDER BY f_stat DESC NULLS LAST, feature) <= 5 AS kept
FROM f
