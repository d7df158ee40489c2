WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
cg AS (SELECT count(*) AS members, count(lower(trim(m.gender))) AS with_gender,
             count(*) FILTER (WHERE lower(trim(m.gender)) = 'male') AS male,
             count(*) FILTER (WHERE lower(trim(m.gender)) = 'female') AS female
      FROM (SELECT unnest("cast") AS m FROM items)),
gc AS (SELECT g, count(*) AS n FROM (SELECT unnest(list_distinct(list_transform(genres, lambda x: trim(x)))) AS g FROM items) WHERE g IS NOT NULL GROUP BY g),
gs AS (SELECT CASE WHEN count(*) > 1 THEN (count(*) + 1.0 - 2.0 * sum(i * n)) / (count(*) * sum(n)) ELSE 0.0 END AS g
       FROM (SELECT n, row_number() OVER (ORDER BY n, g) AS i FROM gc)),
cc AS (SELECT max(n) / sum(n) AS c FROM (SELECT count(*) AS n FROM items GROUP BY coalesce(metadata.origin_country, 'US'))),
yr AS (SELECT abs(count(*) FILTER (WHERE release_year >= 2000) / count(release_year) - 0.5) * 2 AS r FROM items),
p AS (SELECT g, c, r, abs(male - female) / members AS s FROM gs, cc, yr, cg),
q AS (SELECT *, list_filter([g, c, r, s], lambda x: x IS NOT NULL AND x <> 0) AS parts FROM p)
SELECT g, c, r, s, CASE WHEN len(parts) = 0 THEN 0.0 ELSE least(1.0, greatest(0.0, list_sum(parts) / len(parts))) END AS score FROM q
