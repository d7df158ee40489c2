WITH items AS (
  SELECT * FROM catalog_records
  WHERE trim(movie_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(movie_id) ORDER BY submitted_at DESC, record_id DESC) = 1
),
m AS (SELECT lower(trim(m.gender)) AS g, trim(m.ethnicity) AS e, 2026 - m.birth_year AS age FROM (SELECT unnest("cast") AS m FROM items)),
s AS (SELECT count(*) AS n_members, count(g) AS wg, count(*) FILTER (WHERE g = 'male') AS male,
             count(*) FILTER (WHERE g = 'female') AS female, count(DISTINCT e) AS ethnicity_k,
             avg(age) AS age_mean, stddev_samp(age) AS age_std, count(age) AS ages,
             count(*) FILTER (WHERE age < 30) AS young FROM m)
SELECT n_members, male / wg AS male_share, female / wg AS female_share, ethnicity_k, age_mean, age_std,
       list_sort(list_filter([CASE WHEN abs(male / wg - female / wg) > 0.4 THEN 'gender_imbalance' END, CASE WHEN age_std < 10 THEN 'age_uniform' END, CASE WHEN young / ages > 0.8 THEN 'young_skew' END, CASE WHEN wg = 0 THEN 'no_gender_data' END, CASE WHEN ethnicity_k = 0 THEN 'no_ethnicity_data' END, CASE WHEN ages = 0 THEN 'no_age_data' END], lambda x: x IS NOT NULL)) AS flags
FROM s
