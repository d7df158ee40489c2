WITH profiles AS (
  SELECT person_id, name, birthday FROM (
    SELECT person_id, name, birthday, updated_at AS seen, 1 AS own FROM people
    UNION ALL SELECT person_id, name, birthday, fetched_at, 0 FROM person_fetches
  ) QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY seen DESC, own DESC) = 1
), keyed AS (
  SELECT person_id, name, trim(regexp_replace(lower(name), '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS name_key,
    try_cast(split_part(birthday, '-', 1) AS int) AS birth_year
  FROM profiles
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY name_key, birth_year) AS n_profiles FROM keyed
  WHERE birth_year IS NOT NULL AND length(name_key) >= 2 AND NOT regexp_full_match(name_key, '[a-z]+[0-9]+')
)
SELECT person_id, name, name_key, birth_year, n_profiles FROM counted WHERE n_profiles > 1
