d AS (
  SELECT c.ketoan_coso, count(DISTINCT c.hv_id) AS total_students
  FROM con c JOIN live_students s ON s.hv_id = c.hv_id
  WHERE c.deleted_at IS NULL AND c.ketoan_active = 1 AND c.ketoan_coso IS NOT NULL
  GROUP BY c.ketoan_coso)
SELECT ketoan_coso, total_students FROM d
