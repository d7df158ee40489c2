WITH f AS (
  SELECT record_id, release_date AS rd, try_strptime(release_date, '%Y-%m-%d')::DATE AS d, release_year AS y,
         list_transform(list_filter(list_concat(list_transform(coalesce("cast", []), lambda m: m.birth_year),
                                                list_transform(coalesce(crew, []), lambda m: m.birth_year)),
                                    lambda b: b IS NOT NULL), lambda b: release_year - b) AS ages,
         list_contains(coalesce(genres, []), 'Science Fiction') AS scifi, metadata.runtime AS rt
  FROM catalog_records
)
SELECT record_id, 'date_format' AS rule, 'error' AS severity, 1::BIGINT AS n FROM f WHERE rd IS NOT NULL AND rd <> '' AND d IS NULL
UNION ALL
SELECT record_id, 'date_year_mismatch', 'error', 1 FROM f WHERE abs(year(d) - y) > 1
UNION ALL
SELECT record_id, 'future_date', 'warning', 1 FROM f WHERE d > DATE '2026-01-01' + INTERVAL 1095 DAY
UNION ALL
SELECT record_id, 'year_range', 'warning', 1 FROM f WHERE y < 1895 OR y > 2031
UNION ALL
SELECT record_id, 'age_negative', 'error', len(list_filter(ages, lambda a: a < 0)) FROM f WHERE y IS NOT NULL AND len(list_filter(ages, lambda a: a < 0)) > 0
UNION ALL
SELECT record_id, 'age_young', 'warning', len(list_filter(ages, lambda a: a >= 0 AND a < 5)) FROM f WHERE y IS NOT NULL AND len(list_filter(ages, lambda a: a >= 0 AND a < 5)) > 0
UNION ALL
SELECT record_id, 'age_old', 'warning', len(list_filter(ages, lambda a: a > 95)) FROM f WHERE y IS NOT NULL AND len(list_filter(ages, lambda a: a > 95)) > 0
UNION ALL
SELECT record_id, 'historical', 'info', 1 FROM f WHERE y < 1930 AND (scifi OR rt > 180)
