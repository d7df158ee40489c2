WITH f AS (
  SELECT record_id, ratings.average AS a, ratings.count AS n, ratings.tmdb_rating AS tm, ratings.imdb_rating AS im,
         metadata.popularity AS pop, metadata.vote_count AS vc, ratings.tmdb_count AS tc, metadata.vote_average AS va
  FROM catalog_records
)
SELECT record_id, 'average_range' AS rule, 'error' AS severity, 1::BIGINT AS n FROM f WHERE a < 0 OR a > 10
UNION ALL
SELECT record_id, 'count_negative', 'error', 1 FROM f WHERE n < 0
UNION ALL
SELECT record_id, 'sources_disagree', 'warning', 1 FROM f WHERE abs(tm - im) > 2 * sqrt(2)
UNION ALL
SELECT record_id, 'count_zero_average', 'warning', 1 FROM f WHERE n = 0 AND a > 0
UNION ALL
SELECT record_id, 'average_zero_count', 'warning', 1 FROM f WHERE n > 0 AND a = 0
UNION ALL
SELECT record_id, 'popular_low_rated', 'info', 1 FROM f WHERE pop > 100 AND tm > 0 AND tm < 5
UNION ALL
SELECT record_id, 'votes_differ', 'warning', 1 FROM f WHERE vc <> 0 AND tc <> 0 AND vc <> tc
UNION ALL
SELECT record_id, 'vote_average_differs', 'warning', 1 FROM f WHERE va <> 0 AND tm <> 0 AND abs(va - tm) > 0.1
