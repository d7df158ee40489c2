WITH films AS (
  SELECT api_id, genres, keywords FROM film_details QUALIFY row_number() OVER (PARTITION BY api_id ORDER BY fetched_at DESC) = 1
), of_genre AS (
  SELECT DISTINCT api_id, trim(g.name) AS genre FROM (SELECT api_id, unnest(genres) AS g FROM films) WHERE trim(g.name) <> ''
  UNION ALL SELECT api_id, '(all)' FROM films
), tagged AS (
  SELECT DISTINCT api_id, trim(regexp_replace(lower(k.name), '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS keyword
  FROM (SELECT api_id, unnest(keywords) AS k FROM films)
), words AS (
  SELECT * FROM tagged WHERE keyword <> ''
), totals AS (
  SELECT genre, count(*) AS films, count_if(api_id NOT IN (SELECT api_id FROM words)) AS untagged FROM of_genre GROUP BY genre
)
SELECT genre, keyword, count(*) AS n, count(*) / any_value(films) AS share FROM of_genre JOIN words USING (api_id) JOIN totals USING (genre) GROUP BY ALL
UNION ALL
SELECT genre, '', untagged, untagged / films FROM totals
