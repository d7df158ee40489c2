WITH hits AS (SELECT * FROM discover_hits QUALIFY row_number() OVER (PARTITION BY fetch_id, pos) = 1),
per AS (SELECT strategy, api_id, count(*) AS hits, min(fetched_at) AS t FROM hits GROUP BY ALL),
film AS (SELECT api_id, count(*) AS ns, arg_min(strategy, (t, strategy)) AS fs FROM per GROUP BY api_id)
SELECT strategy, sum(hits)::BIGINT AS hits, count(*) AS films, count(*) FILTER (WHERE ns = 1) AS exclusive,
       count(*) FILTER (WHERE fs = strategy) AS first_found
FROM per JOIN film USING (api_id) GROUP BY strategy
