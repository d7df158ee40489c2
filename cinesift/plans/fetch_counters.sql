WITH hits AS (SELECT * FROM discover_hits QUALIFY row_number() OVER (PARTITION BY fetch_id, pos) = 1),
vals AS (
  SELECT DISTINCT fetch_id, pos, 'genre' AS dimension, coalesce(gl.name, 'Unknown') AS value
  FROM (SELECT fetch_id, pos, unnest(list_distinct(genre_ids)) AS gid FROM hits) h LEFT JOIN genre_list gl ON gl.genre_id = h.gid
  WHERE gid IS NOT NULL
  UNION ALL
  SELECT fetch_id, pos, 'country', c FROM (SELECT fetch_id, pos, unnest(list_distinct(origin_country)) AS c FROM hits) WHERE c IS NOT NULL
  UNION ALL
  SELECT fetch_id, pos, 'language', original_language FROM hits WHERE original_language IS NOT NULL
  UNION ALL
  SELECT fetch_id, pos, 'decade', CAST(CAST(floor(CAST(substr(release_date, 1, 4) AS INTEGER) / 10) * 10 AS INTEGER) AS VARCHAR) || 's'
  FROM hits WHERE regexp_matches(release_date, '^[0-9]{4}')
),
counters AS (SELECT dimension, value, count(*) AS n FROM vals GROUP BY ALL)
SELECT dimension, value, n FROM counters
