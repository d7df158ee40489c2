WITH newest AS (
  SELECT * FROM film_credits QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY api_id)
), jobs(name, job) AS (
  VALUES ('screenplay', 'Writer'), ('executive producer', 'Producer'), ('co-producer', 'Producer'),
    ('director of photography', 'Cinematographer'), ('film editor', 'Editor'), ('music', 'Composer'),
    ('original music composer', 'Composer'), ('production design', 'Production Designer'), ('costume design', 'Costume Designer')
), departments(name, department) AS (
  VALUES ('director', 'Directing'), ('writer', 'Writing'), ('cinematography', 'Camera'), ('photography', 'Camera'),
    ('music', 'Sound'), ('art direction', 'Art'), ('costume', 'Costume & Make-Up'), ('makeup', 'Costume & Make-Up'),
    ('vfx', 'Visual Effects'), ('directing', 'Directing'), ('writing', 'Writing'), ('production', 'Production'),
    ('camera', 'Camera'), ('editing', 'Editing'), ('sound', 'Sound'), ('art', 'Art'),
    ('costume & make-up', 'Costume & Make-Up'), ('visual effects', 'Visual Effects'), ('lighting', 'Lighting')
), crew AS (
  SELECT api_id, p.person_id, trim(p.job) AS raw, coalesce(d.department, 'Crew') AS department
  FROM (SELECT api_id, unnest(crew) AS p FROM newest)
  LEFT JOIN departments d ON d.name = lower(trim(p.department))
  WHERE trim(p.job) <> ''
), named AS (
  SELECT api_id, person_id, department, coalesce(j.job, list_aggregate(
    list_transform(regexp_extract_all(raw, '[^ -]+[ -]*'), lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', '')) AS job
  FROM crew LEFT JOIN jobs j ON j.name = lower(raw)
)
SELECT DISTINCT api_id, person_id, job, department, CASE
  WHEN lower(job) IN ('director', 'writer', 'producer', 'cinematographer', 'editor', 'composer') THEN lower(job) ELSE 'producer' END AS role
FROM named WHERE person_id IS NOT NULL
UNION
SELECT api_id, p.person_id, 'Actor', 'Acting', 'actor'
FROM (SELECT api_id, unnest("cast") AS p FROM newest) WHERE p.person_id IS NOT NULL
