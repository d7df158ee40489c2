WITH e AS (SELECT file_id, path, lower(trim(expected_md5)) AS expected, lower(content_md5) AS actual FROM ingest_files),
s AS (
  SELECT file_id, path,
         CASE WHEN expected IS NULL OR expected = '' THEN 'unchecked' WHEN expected = actual THEN 'ok' ELSE 'mismatch' END AS status
  FROM e
)
SELECT file_id, path, status, status <> 'mismatch' AS passed FROM s
