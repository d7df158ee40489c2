WITH lines AS (SELECT * FROM raw_submissions QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
p AS (
  SELECT line_id, file_name, line_no, regexp_replace(body, '^\s+|\s+$', '', 'g') AS b FROM lines
),
v AS (SELECT line_id, file_name, line_no, CASE WHEN json_valid(b) THEN b ELSE 'null' END AS vb FROM p),
o AS (SELECT *, coalesce(json_type(vb) = 'OBJECT', false) AS obj FROM v),
q AS (SELECT line_id, file_name, line_no, obj, CASE WHEN obj THEN vb ELSE '{}' END AS b FROM o),
ty AS (
  SELECT *,
         CASE WHEN obj THEN json_type(b, '$.movie_id') END AS t_movie_id,
         CASE WHEN obj THEN json_type(b, '$.title') END AS t_title,
         CASE WHEN obj THEN json_type(b, '$.synopsis') END AS t_synopsis,
         CASE WHEN obj THEN json_type(b, '$.release_year') END AS t_release_year,
         CASE WHEN obj THEN json_type(b, '$.runtime_mins') END AS t_runtime_mins,
         CASE WHEN obj THEN json_type(b, '$.genres') END AS t_genres,
         CASE WHEN obj THEN json_type(b, '$.cast') END AS t_cast,
         CASE WHEN obj THEN json_type(b, '$.crew') END AS t_crew,
         CASE WHEN obj THEN json_type(b, '$.ratings') END AS t_ratings,
         CASE WHEN obj THEN json_type(b, '$.metadata') END AS t_metadata
  FROM q
),
st AS (
  SELECT *, coalesce(CASE WHEN NOT (t_movie_id IS NOT NULL AND t_movie_id <> 'NULL') THEN 'movie_id' END, CASE WHEN NOT (t_title IS NOT NULL AND t_title <> 'NULL') THEN 'title' END) AS missing, coalesce(CASE WHEN (t_movie_id IS NOT NULL AND t_movie_id <> 'NULL') AND NOT (t_movie_id = 'VARCHAR') THEN 'movie_id' END, CASE WHEN (t_title IS NOT NULL AND t_title <> 'NULL') AND NOT (t_title = 'VARCHAR') THEN 'title' END, CASE WHEN (t_synopsis IS NOT NULL AND t_synopsis <> 'NULL') AND NOT (t_synopsis = 'VARCHAR') THEN 'synopsis' END, CASE WHEN (t_release_year IS NOT NULL AND t_release_year <> 'NULL') AND NOT ((t_release_year IN ('BIGINT', 'UBIGINT', 'HUGEINT') OR (t_release_year = 'DOUBLE' AND TRY_CAST(json_extract_string(b, '$.release_year') AS DOUBLE) = floor(TRY_CAST(json_extract_string(b, '$.release_year') AS DOUBLE))) OR (t_release_year = 'VARCHAR' AND regexp_full_match(json_extract_string(b, '$.release_year'), '-?[0-9]+')))) THEN 'release_year' END, CASE WHEN (t_runtime_mins IS NOT NULL AND t_runtime_mins <> 'NULL') AND NOT ((t_runtime_mins IN ('BIGINT', 'UBIGINT', 'HUGEINT') OR (t_runtime_mins = 'DOUBLE' AND TRY_CAST(json_extract_string(b, '$.runtime_mins') AS DOUBLE) = floor(TRY_CAST(json_extract_string(b, '$.runtime_mins') AS DOUBLE))) OR (t_runtime_mins = 'VARCHAR' AND regexp_full_match(json_extract_string(b, '$.runtime_mins'), '-?[0-9]+')))) THEN 'runtime_mins' END, CASE WHEN (t_genres IS NOT NULL AND t_genres <> 'NULL') AND NOT ((t_genres = 'ARRAY' AND len(list_filter(json_extract(b, '$.genres[*]'), lambda e: json_type(e) <> 'VARCHAR')) = 0)) THEN 'genres' END, CASE WHEN (t_cast IS NOT NULL AND t_cast <> 'NULL') AND NOT (t_cast = 'ARRAY') THEN 'cast' END, CASE WHEN (t_crew IS NOT NULL AND t_crew <> 'NULL') AND NOT (t_crew = 'ARRAY') THEN 'crew' END, CASE WHEN (t_ratings IS NOT NULL AND t_ratings <> 'NULL') AND NOT (t_ratings = 'OBJECT') THEN 'ratings' END, CASE WHEN (t_metadata IS NOT NULL AND t_metadata <> 'NULL') AND NOT (t_metadata = 'OBJECT') THEN 'metadata' END) AS bad FROM ty
),
status AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN NOT obj THEN 'bad_json' WHEN missing IS NOT NULL THEN 'missing_field' WHEN bad IS NOT NULL THEN 'bad_type' ELSE 'ok' END AS status,
         CASE WHEN NOT obj THEN 'body' WHEN missing IS NOT NULL THEN missing ELSE bad END AS reason,
         b, t_release_year
  FROM st
),
result AS (
  SELECT line_id, file_name, line_no, status, reason,
         CASE WHEN status = 'ok' THEN json_extract_string(b, '$.movie_id') END AS movie_id,
         CASE WHEN status = 'ok' THEN
           CASE WHEN t_release_year = 'VARCHAR' THEN TRY_CAST(json_extract_string(b, '$.release_year') AS INTEGER)
                ELSE TRY_CAST(TRY_CAST(json_extract_string(b, '$.release_year') AS DOUBLE) AS INTEGER) END END AS release_year
  FROM status
)
SELECT * FROM result
