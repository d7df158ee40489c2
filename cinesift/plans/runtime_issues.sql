WITH f AS (SELECT record_id, metadata.runtime AS rt FROM catalog_records)
SELECT record_id, 'runtime_missing' AS rule, 'info' AS severity, 1::BIGINT AS n FROM f WHERE rt IS NULL
UNION ALL
SELECT record_id, 'runtime_invalid', 'error', 1 FROM f WHERE rt < 1
UNION ALL
SELECT record_id, 'runtime_short', 'warning', 1 FROM f WHERE rt >= 1 AND rt < 40
UNION ALL
SELECT record_id, 'runtime_long', 'warning', 1 FROM f WHERE rt > 300
