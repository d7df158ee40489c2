WITH films AS (
  SELECT * FROM film_details QUALIFY row_number() OVER (PARTITION BY api_id ORDER BY fetched_at DESC) = 1
), film_genres AS (
  SELECT DISTINCT api_id, g.id FROM (SELECT api_id, unnest(genres) AS g FROM films) WHERE g.id IS NOT NULL
), newest AS (
  SELECT * FROM film_credits QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY api_id)
)
SELECT 'films' AS table_name, count(*) AS n_loaded, 0 AS n_dangling FROM films
UNION ALL
SELECT 'film_genres', count_if(id IN (SELECT genre_id FROM genre_list)), count_if(id NOT IN (SELECT genre_id FROM genre_list)) FROM film_genres
UNION ALL
SELECT 'film_keywords', count(DISTINCT (api_id, k.id)), 0 FROM (SELECT api_id, unnest(keywords) AS k FROM films) WHERE k.id IS NOT NULL
UNION ALL
SELECT 'film_companies', count(DISTINCT (api_id, c.id)), 0 FROM (SELECT api_id, unnest(production_companies) AS c FROM films) WHERE c.id IS NOT NULL
UNION ALL
SELECT 'credits', count_if(linked), count_if(NOT linked) FROM (
  SELECT api_id IN (SELECT api_id FROM films) AND person_id IN (SELECT person_id FROM people) AS linked FROM ({standardised_credits})
)
