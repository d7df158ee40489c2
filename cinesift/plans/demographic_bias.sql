WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
cg AS (SELECT count(*) AS members, count(lower(trim(m.gender))) AS with_gender,
             count(*) FILTER (WHERE lower(trim(m.gender)) = 'male') AS male,
             count(*) FILTER (WHERE lower(trim(m.gender)) = 'female') AS female
      FROM (SELECT unnest("cast") AS m FROM items)),
jg AS (SELECT trim(m.job) AS job, coalesce(lower(trim(m.gender)), 'unknown') AS gender, count(*) AS n
      FROM (SELECT unnest(crew) AS m FROM items) GROUP BY 1, 2),
dom AS (SELECT coalesce(list_sort(list(lower(job) || '_male_dominated')), []) AS jf FROM (
          SELECT job, sum(n) FILTER (WHERE gender = 'male') / sum(n) AS m FROM jg WHERE job IN ('Director', 'Writer', 'Producer') GROUP BY job)
        WHERE m > 0.8),
r AS (SELECT abs(male - female) / with_gender AS gap, jf FROM cg, dom)
SELECT ['LOW','MEDIUM','HIGH','CRITICAL'][greatest(0, CASE WHEN gap > 0.3 THEN 1 ELSE 0 END, CASE WHEN len(jf) > 0 THEN 2 ELSE 0 END) + 1] AS severity,
       list_sort(list_concat(list_sort(list_filter([CASE WHEN gap > 0.3 THEN 'cast_gender_imbalance' END], lambda x: x IS NOT NULL)), jf)) AS flags, gap
FROM r
