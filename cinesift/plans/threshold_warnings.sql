WITH f AS (
  SELECT record_id, coalesce(length(synopsis), 0) AS sl, length(title) AS tl, release_year AS y, ratings.count AS c,
         len(coalesce("cast", [])) AS nc, len(coalesce(crew, [])) AS nw
  FROM catalog_records
)
SELECT record_id, 'synopsis_short' AS rule, 'warning' AS severity, sl::DOUBLE AS value FROM f WHERE sl < 50
UNION ALL
SELECT record_id, 'title_short', 'error', tl FROM f WHERE tl < 1
UNION ALL
SELECT record_id, 'year_range', 'warning', y FROM f WHERE y < 1895 OR y > 2030
UNION ALL
SELECT record_id, 'low_rating_count', 'warning', c FROM f WHERE c < 1
UNION ALL
SELECT record_id, 'large_cast', 'warning', nc FROM f WHERE nc > 50
UNION ALL
SELECT record_id, 'large_crew', 'warning', nw FROM f WHERE nw > 30
