-- Call and day codes the lookups lack, with point counts.
SELECT 'call' AS code_kind, call_id AS code, count(*) AS n_points FROM gps_points
WHERE call_id IS NULL OR call_id NOT IN (SELECT id FROM call_type) GROUP BY call_id
UNION ALL
SELECT 'day' AS code_kind, day_id AS code, count(*) AS n_points FROM gps_points
WHERE day_id IS NULL OR day_id NOT IN (SELECT id FROM day_type) GROUP BY day_id
