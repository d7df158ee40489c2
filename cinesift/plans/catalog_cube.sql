WITH items AS (
  SELECT trim(movie_id) AS mid, * FROM catalog_records WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
), valued AS (
  SELECT mid, ratings.average AS rating, list_transform("cast", lambda p: lower(trim(p.gender))) AS genders,
    list_filter(list_distinct(list_transform(coalesce(genres, []), lambda g: trim(g))), lambda g: g IS NOT NULL) AS genres,
    coalesce(metadata.origin_country, 'US') AS country, coalesce(metadata.original_language, 'en') AS language,
    CASE WHEN release_year IS NULL THEN [] ELSE [CAST(CAST(floor(release_year / 10) * 10 AS BIGINT) AS VARCHAR) || 's'] END AS decades
  FROM items
), by_genre AS (SELECT *, unnest(list_append(genres, NULL)) AS genre FROM valued),
by_country AS (SELECT * EXCLUDE (country), unnest([country, NULL]) AS country FROM by_genre),
by_language AS (SELECT * EXCLUDE (language), unnest([language, NULL]) AS language FROM by_country),
by_decade AS (SELECT *, unnest(list_append(decades, NULL)) AS decade FROM by_language)
SELECT genre, country, language, decade, count(*) AS n_items, avg(rating) AS mean_rating,
  sum(len(list_filter(genders, lambda g: g = 'female'))) / nullif(sum(len(list_filter(genders, lambda g: g IS NOT NULL))), 0) AS female_share
FROM by_decade GROUP BY genre, country, language, decade
