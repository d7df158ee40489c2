WITH responses AS (
  SELECT DISTINCT * FROM person_fetches
), marked AS (
  SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR birthday IS DISTINCT FROM lag(birthday) OVER w
    OR gender IS DISTINCT FROM lag(gender) OVER w
    OR known_for_department IS DISTINCT FROM lag(known_for_department) OVER w AS starts
  FROM responses WINDOW w AS (PARTITION BY person_id ORDER BY fetched_at)
), numbered AS (
  SELECT *, sum(starts::int) OVER (PARTITION BY person_id ORDER BY fetched_at)::int AS version FROM marked
), versions AS (
  SELECT person_id, version, name, birthday, gender, known_for_department, min(fetched_at) AS valid_from, count(*) AS n_fetches
  FROM numbered GROUP BY ALL
)
SELECT person_id, version, name, birthday, gender, known_for_department, valid_from,
  lead(valid_from) OVER w AS valid_to, n_fetches,
  CASE WHEN version = 1 THEN [] ELSE list_filter([
    CASE WHEN birthday IS DISTINCT FROM lag(birthday) OVER w THEN 'birthday' END,
    CASE WHEN gender IS DISTINCT FROM lag(gender) OVER w THEN 'gender' END,
    CASE WHEN known_for_department IS DISTINCT FROM lag(known_for_department) OVER w THEN 'known_for_department' END,
    CASE WHEN name IS DISTINCT FROM lag(name) OVER w THEN 'name' END], lambda x: x IS NOT NULL) END AS changed
FROM versions WINDOW w AS (PARTITION BY person_id ORDER BY version)
