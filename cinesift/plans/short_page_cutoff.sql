WITH rows AS (SELECT * FROM fetch_log QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1),
per AS (
  SELECT run_id, min(strategy) AS strategy,
         coalesce(min(page) FILTER (WHERE http_status = 200 AND n_results < 15), max(page) FILTER (WHERE http_status = 200)) AS last_page,
         count(*) FILTER (WHERE http_status <> 200) AS failed
  FROM rows GROUP BY run_id
)
SELECT p.run_id, p.strategy, p.last_page::INTEGER AS last_page,
       count(r.fetch_id) AS pages_kept, coalesce(sum(r.n_results), 0)::BIGINT AS results_kept, p.failed
FROM per p LEFT JOIN rows r ON r.run_id = p.run_id AND r.http_status = 200 AND r.page <= p.last_page
GROUP BY p.run_id, p.strategy, p.last_page, p.failed
