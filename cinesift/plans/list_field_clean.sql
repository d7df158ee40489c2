WITH a AS (
  SELECT record_id,
    list_filter(list_transform(metadata.keywords, lambda x: trim(x)), lambda x: x IS NOT NULL AND x <> '') AS kw,
    list_filter(list_transform(metadata.production_companies, lambda x: trim(x)), lambda x: x IS NOT NULL AND x <> '') AS co,
    list_filter(list_transform(metadata.production_countries, lambda x: trim(x)), lambda x: regexp_full_match(x, '[A-Z]{2}')) AS ct
  FROM catalog_records WHERE metadata IS NOT NULL
),
b AS (
  SELECT record_id, kw, list_transform(kw, lambda x: lower(x)) AS kwl, co, list_transform(co, lambda x: lower(x)) AS col, ct FROM a
),
c AS (
  SELECT record_id,
    list_filter(kw, lambda x, i: list_position(kwl, lower(x)) = i) AS keywords,
    list_filter(co, lambda x, i: list_position(col, lower(x)) = i) AS companies,
    list_filter(ct, lambda x, i: list_position(ct, x) = i) AS countries
  FROM b
)
SELECT record_id,
  CASE WHEN len(keywords) > 0 THEN keywords END AS keywords,
  CASE WHEN len(companies) > 0 THEN companies END AS companies,
  CASE WHEN len(countries) > 0 THEN countries END AS countries
FROM c
