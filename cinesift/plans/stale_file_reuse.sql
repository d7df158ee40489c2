WITH a AS (
  SELECT file_id, path, size_bytes,
         (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(modified_at)) / 3.6e9 AS age_hours
  FROM ingest_files
)
SELECT file_id, path, age_hours, size_bytes > 0 AND age_hours < 24 AS reuse FROM a
