WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
ppl AS (
  SELECT 'cast' AS kind, c.gender, c.ethnicity, NULL::VARCHAR AS job, release_year - c.birth_year AS age
  FROM (SELECT release_year, unnest("cast") AS c FROM items)
  UNION ALL
  SELECT 'crew', c.gender, NULL, c.job, release_year - c.birth_year
  FROM (SELECT release_year, unnest(crew) AS c FROM items)
),
per_kind AS (SELECT kind, count(*) AS total FROM ppl GROUP BY kind),
attrs AS (
  SELECT kind, 'gender' AS attribute, coalesce(lower(trim(gender)), 'unknown') AS value FROM ppl
  UNION ALL SELECT kind, 'ethnicity', coalesce(trim(ethnicity), 'unknown') FROM ppl
  UNION ALL SELECT kind, 'job', trim(job) FROM ppl WHERE kind = 'crew' AND job IS NOT NULL
),
shares AS (
  SELECT kind, attribute, value, count(*) AS n, count(*) / any_value(total) AS share
  FROM attrs JOIN per_kind USING (kind) GROUP BY kind, attribute, value
),
ages AS (
  SELECT kind, count(age) AS n, avg(age) AS mean, quantile_cont(age, 0.5)::DOUBLE AS median,
         coalesce(stddev_samp(age), 0.0) AS stdev, min(age)::DOUBLE AS min, max(age)::DOUBLE AS max
  FROM ppl WHERE age IS NOT NULL GROUP BY kind
)
SELECT * FROM shares
UNION ALL SELECT kind, 'age', 'mean', n, mean FROM ages
UNION ALL SELECT kind, 'age', 'median', n, median FROM ages
UNION ALL SELECT kind, 'age', 'stdev', n, stdev FROM ages
UNION ALL SELECT kind, 'age', 'min', n, min FROM ages
UNION ALL SELECT kind, 'age', 'max', n, max FROM ages
