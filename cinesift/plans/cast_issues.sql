WITH f AS (
  SELECT record_id, len(coalesce("cast", [])) AS size,
         list_filter(list_transform(coalesce("cast", []), lambda m: lower(trim(m.name))), lambda x: x IS NOT NULL) AS names,
         list_filter(list_transform(coalesce("cast", []), lambda m: m."order"), lambda o: o > 0) AS orders,
         len(list_filter(coalesce("cast", []), lambda m: m."character" IS NULL OR m."character" = '')) AS unnamed
  FROM catalog_records
)
SELECT record_id, 'no_cast' AS rule, 'warning' AS severity, 1::BIGINT AS n FROM f WHERE size = 0
UNION ALL
SELECT record_id, 'repeated_name', 'warning', len(names) - len(list_distinct(names)) FROM f WHERE size > 0 AND len(names) > len(list_distinct(names))
UNION ALL
SELECT record_id, 'repeated_order', 'warning', 1 FROM f WHERE size > 0 AND len(orders) <> len(list_distinct(orders))
UNION ALL
SELECT record_id, 'large_cast', 'warning', 1 FROM f WHERE size > 100
UNION ALL
SELECT record_id, 'small_cast', 'info', 1 FROM f WHERE size > 0 AND size < 3
UNION ALL
SELECT record_id, 'unnamed_characters', 'info', 1 FROM f WHERE size > 0 AND unnamed > size / 2
