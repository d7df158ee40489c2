WITH instant AS (
  SELECT TIMESTAMPTZ '2025-01-01 00:00:00+00' AS now_at
), found AS (
  SELECT api_id, max(popularity) AS popularity FROM discover_hits, instant WHERE fetched_at <= now_at GROUP BY api_id
), details AS (
  SELECT api_id, now_at - max(fetched_at) < INTERVAL 24 HOUR AS fresh FROM film_details, instant WHERE fetched_at <= now_at GROUP BY api_id, now_at
), credits AS (
  SELECT api_id, now_at - max(fetched_at) < INTERVAL 24 HOUR AS fresh FROM film_credits, instant WHERE fetched_at <= now_at GROUP BY api_id, now_at
), states AS (
  SELECT f.api_id, CASE WHEN d.fresh IS NULL THEN 'missing' WHEN d.fresh THEN 'fresh' ELSE 'stale' END AS details,
    CASE WHEN c.fresh IS NULL THEN 'missing' WHEN c.fresh THEN 'fresh' ELSE 'stale' END AS credits, popularity
  FROM found f LEFT JOIN details d USING (api_id) LEFT JOIN credits c USING (api_id)
)
SELECT * FROM states WHERE details <> 'fresh' OR credits <> 'fresh'
