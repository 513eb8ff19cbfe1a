first_line AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lop_id ORDER BY id) AS rn FROM class_schedules)
  WHERE rn = 1),
branch_teachers AS (
  SELECT DISTINCT f.teacher_id FROM first_line f JOIN classes c ON c.lop_id = f.lop_id
  WHERE c.lop_cn = $branch AND f.teacher_id IS NOT NULL),
per_person AS (
  SELECT p.id_gg, p.ho_va_ten, sum(p.cost) AS total_cost
  FROM person_branch_cost p WHERE p.lop_cn IN (SELECT lop_cn FROM rev_branch)
  GROUP BY p.id_gg, p.ho_va_ten)
SELECT pp.id_gg, r.fullname || ' (' || s.level || ')' AS label, s.working_status, pp.total_cost, r.revenue,
       round_even(pp.total_cost / nullif(r.revenue, 0) * 100 * 100, 0) / 100 AS cost_revenue_pct
FROM per_person pp
JOIN rev_person r ON r.staff_id = pp.id_gg
JOIN prorated s ON s.id_gg = pp.id_gg
WHERE pp.id_gg IN (SELECT teacher_id FROM branch_teachers)
  AND s.working_status IN ('Fulltime', 'Partime')
