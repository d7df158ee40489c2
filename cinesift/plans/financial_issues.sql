WITH f AS (
  SELECT record_id, metadata.budget AS b, metadata.revenue AS r, CASE WHEN release_year IS NULL THEN 1.0 WHEN release_year * 2 < 3945 THEN 6.87 WHEN release_year * 2 < 3955 THEN 4.86 WHEN release_year * 2 < 3965 THEN 3.16 WHEN release_year * 2 < 3975 THEN 2.45 WHEN release_year * 2 < 3985 THEN 2.02 WHEN release_year * 2 < 3995 THEN 1.71 WHEN release_year * 2 < 4005 THEN 1.48 WHEN release_year * 2 < 4015 THEN 1.34 WHEN release_year * 2 < 4025 THEN 1.21 WHEN release_year * 2 < 4035 THEN 1.09 WHEN release_year * 2 < 4041 THEN 1.0 WHEN release_year * 2 < 4043 THEN 0.96 WHEN release_year * 2 < 4045 THEN 0.89 WHEN release_year * 2 < 4047 THEN 0.84 ELSE 0.81 END AS fac FROM catalog_records
),
g AS (SELECT *, (b IS NULL OR b = 0) AND (r IS NULL OR r = 0) AS none, r / b AS ratio, b * fac AS ab, r * fac AS ar FROM f)
SELECT record_id, 'no_financials' AS rule, 'info' AS severity, 1::BIGINT AS n FROM g WHERE none
UNION ALL
SELECT record_id, 'budget_negative', 'error', 1 FROM g WHERE NOT none AND b < 0
UNION ALL
SELECT record_id, 'budget_low', 'warning', 1 FROM g WHERE NOT none AND b >= 0 AND ab > 0 AND ab < 1000
UNION ALL
SELECT record_id, 'budget_high', 'warning', 1 FROM g WHERE NOT none AND b >= 0 AND ab > 5e8
UNION ALL
SELECT record_id, 'revenue_negative', 'error', 1 FROM g WHERE NOT none AND r < 0
UNION ALL
SELECT record_id, 'revenue_high', 'warning', 1 FROM g WHERE NOT none AND r >= 0 AND ar > 3e9
UNION ALL
SELECT record_id, 'ratio_high', 'warning', 1 FROM g WHERE b > 0 AND r > 0 AND ratio > 100
UNION ALL
SELECT record_id, 'ratio_low', 'warning', 1 FROM g WHERE b > 0 AND r > 0 AND ratio <= 100 AND ratio < 0.01
UNION ALL
SELECT record_id, 'ratio_below_half', 'info', 1 FROM g WHERE b > 0 AND r > 0 AND ratio >= 0.01 AND ratio < 0.5
