WITH items AS (
  SELECT trim(movie_id) AS mid, * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
)
SELECT mid AS movie_id,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'Action') THEN 1.0 ELSE 0.0 END AS genre_action,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'Adventure') THEN 1.0 ELSE 0.0 END AS genre_adventure,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'Animation') THEN 1.0 ELSE 0.0 END AS genre_animation,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'Comedy') THEN 1.0 ELSE 0.0 END AS genre_comedy,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'Crime') THEN 1.0 ELSE 0.0 END AS genre_crime,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'Documentary') THEN 1.0 ELSE 0.0 END AS genre_documentary,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'Drama') THEN 1.0 ELSE 0.0 END AS genre_drama,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'Family') THEN 1.0 ELSE 0.0 END AS genre_family,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'Fantasy') THEN 1.0 ELSE 0.0 END AS genre_fantasy,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'History') THEN 1.0 ELSE 0.0 END AS genre_history,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'Horror') THEN 1.0 ELSE 0.0 END AS genre_horror,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'Music') THEN 1.0 ELSE 0.0 END AS genre_music,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'Mystery') THEN 1.0 ELSE 0.0 END AS genre_mystery,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'Romance') THEN 1.0 ELSE 0.0 END AS genre_romance,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'Science Fiction') THEN 1.0 ELSE 0.0 END AS genre_science_fiction,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'TV Movie') THEN 1.0 ELSE 0.0 END AS genre_tv_movie,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'Thriller') THEN 1.0 ELSE 0.0 END AS genre_thriller,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'War') THEN 1.0 ELSE 0.0 END AS genre_war,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'Western') THEN 1.0 ELSE 0.0 END AS genre_western,
       CASE WHEN list_contains(list_transform(coalesce(genres, []), lambda x: trim(x)), 'Other') THEN 1.0 ELSE 0.0 END AS genre_other
FROM items
