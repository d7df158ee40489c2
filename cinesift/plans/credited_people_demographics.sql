WITH latest AS (SELECT * FROM film_credits QUALIFY row_number() OVER (PARTITION BY api_id ORDER BY fetched_at DESC) = 1),
credited AS (
  SELECT DISTINCT api_id, person_id, department FROM (
    SELECT api_id, c.person_id AS person_id, 'Acting' AS department FROM (SELECT api_id, unnest("cast") AS c FROM latest)
    UNION ALL
    SELECT api_id, c.person_id, trim(c.department) FROM (SELECT api_id, unnest(crew) AS c FROM latest)
  )
),
g AS (
  SELECT c.department,
         coalesce(CASE p.gender WHEN 0 THEN 'unknown' WHEN 1 THEN 'female' WHEN 2 THEN 'male' WHEN 3 THEN 'non-binary' END, 'unknown') AS gender
  FROM credited c LEFT JOIN people p ON p.person_id = c.person_id
)
SELECT department, gender, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY department) AS share
FROM g GROUP BY department, gender
