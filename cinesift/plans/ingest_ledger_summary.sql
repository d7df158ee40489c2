WITH a AS (SELECT source, action, count(*) AS c FROM ingest_files GROUP BY ALL),
m AS (SELECT source, map_from_entries(list((action, c))) AS actions FROM a GROUP BY source)
SELECT f.source, count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS latest_modified,
       arg_max(path, (modified_at, file_id)) AS latest_path,
       count(*) FILTER (WHERE license_url IS NOT NULL AND license_url <> '') AS n_with_license,
       any_value(m.actions) AS actions
FROM ingest_files f JOIN m USING (source)
GROUP BY f.source
