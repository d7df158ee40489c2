WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
geo AS (SELECT coalesce(metadata.origin_country, 'US') AS country, coalesce(metadata.original_language, 'en') AS lang FROM items),
cc AS (SELECT country, count(*) AS n FROM geo GROUP BY 1),
lc AS (SELECT lang, count(*) AS n FROM geo GROUP BY 1),
ni AS (SELECT count(*) AS n FROM items)
SELECT (SELECT count(*) FROM cc) AS unique_countries,
       (SELECT count(*) FROM lc) AS unique_languages,
       (SELECT country FROM cc ORDER BY n DESC, country LIMIT 1) AS top_country,
       (SELECT lang FROM lc ORDER BY n DESC, lang LIMIT 1) AS top_language,
       (SELECT max(n) FROM cc) / (SELECT n FROM ni) AS top_country_share,
       (SELECT max(n) FROM lc) / (SELECT n FROM ni) AS top_language_share,
       coalesce((SELECT n FROM cc WHERE country = 'US'), 0) / (SELECT n FROM ni) AS us_share,
       coalesce((SELECT n FROM lc WHERE lang = 'en'), 0) / (SELECT n FROM ni) AS en_share
