counts AS (
  SELECT 'attendance_revenue' AS component, (SELECT count(*) FROM rev_branch) AS rows
  UNION ALL SELECT 'transfer_fee', (SELECT count(*) FROM fee_branch)
  UNION ALL SELECT 'completed_revenue', (SELECT count(DISTINCT ketoan_coso) FROM completed)
  UNION ALL SELECT 'overtime_pay', (SELECT count(*) FROM overtime_branch)
  UNION ALL SELECT 'fixed_salary', (SELECT count(*) FROM allocation))
SELECT component, rows > 0 AS has_data, rows FROM counts
