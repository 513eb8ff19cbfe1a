done_ AS (SELECT 1)
SELECT o.id_gg, o.ho_va_ten, o.salary_prorated, o.overtime_pay,
       round_even(o.overtime_pay / nullif(o.salary_prorated + o.overtime_pay, 0) * 100 * 100, 0) / 100 AS out_pct
FROM overtime_person o JOIN prorated p ON p.ho_va_ten = o.ho_va_ten
WHERE (o.working_status IS NULL OR o.working_status <> 'Ngoài giờ')
  AND o.salary_prorated <> 0
  AND o.id_gg IN (SELECT id FROM staff WHERE dept = $branch)
