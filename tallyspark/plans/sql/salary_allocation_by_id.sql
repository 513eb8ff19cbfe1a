central_ids AS (SELECT id FROM staff WHERE dept IS NULL),
by_id AS (
  SELECT 'hours' AS part, id_gg, ho_va_ten, lop_cn,
         round_even(salary_prorated * (h / nullif(sum(h) OVER (PARTITION BY id_gg), 0)) * 100, 0) / 100 AS allocated
  FROM in_hours WHERE id_gg NOT IN (SELECT id FROM central_ids)
  UNION ALL
  SELECT 'shared', p.id_gg, p.ho_va_ten, s.lop_cn, round_even(s.share * p.salary_prorated * 100, 0) / 100
  FROM prorated p, (VALUES (1, 0.26), (2, 0.26), (3, 0.18), (5, 0.30)) s(lop_cn, share)
  WHERE p.id_gg IN (SELECT id FROM central_ids))
SELECT * FROM by_id
