WITH hits AS (SELECT * FROM discover_hits QUALIFY row_number() OVER (PARTITION BY fetch_id, pos) = 1),
pages AS (SELECT run_id, page, count(*) AS n FROM hits GROUP BY ALL),
cut AS (SELECT run_id, min(page) FILTER (WHERE n < 15) AS cut FROM pages GROUP BY run_id),
firsts AS (SELECT run_id, api_id, min(page) AS fp FROM hits GROUP BY ALL),
kept AS (
  SELECT h.run_id, h.page, h.pos, h.api_id, h.title
  FROM hits h JOIN firsts f ON h.run_id = f.run_id AND h.api_id = f.api_id AND h.page = f.fp
  JOIN cut c ON h.run_id = c.run_id
  WHERE c.cut IS NULL OR h.page <= c.cut
),
ranked AS (SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY page, pos, api_id)::INTEGER AS rank, api_id, page, pos, title FROM kept)
SELECT * FROM ranked WHERE rank <= 150
