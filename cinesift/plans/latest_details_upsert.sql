SELECT api_id, fetched_at, title, runtime, budget, revenue, vote_count, popularity,
       count(*) OVER (PARTITION BY api_id) AS n_fetches, min(fetched_at) OVER (PARTITION BY api_id) AS first_fetched_at
FROM film_details
QUALIFY row_number() OVER (PARTITION BY api_id ORDER BY fetched_at DESC) = 1
