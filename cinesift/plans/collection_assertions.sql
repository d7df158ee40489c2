WITH per_id AS (SELECT trim(movie_id) AS k, count(*) AS n FROM catalog_records GROUP BY 1)
SELECT (SELECT count(*) FROM catalog_records) AS n_rows,
       count(*) FILTER (WHERE k IS NOT NULL AND k <> '') AS n_ids,
       count(*) FILTER (WHERE k IS NOT NULL AND k <> '' AND n > 1) AS duplicate_ids,
       coalesce(sum(n) FILTER (WHERE k IS NULL OR k = ''), 0)::BIGINT AS null_ids,
       (SELECT list_sort(list_distinct(list(source))) FROM catalog_records) AS sources,
       count(*) FILTER (WHERE k IS NOT NULL AND k <> '' AND n > 1) = 0 AND coalesce(sum(n) FILTER (WHERE k IS NULL OR k = ''), 0) = 0 AS unique_ok
FROM per_id
