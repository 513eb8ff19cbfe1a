fixed AS (SELECT lop_cn, sum(allocated) AS fixed_salary FROM allocation WHERE lop_cn IS NOT NULL GROUP BY lop_cn),
ratio AS (
  SELECT f.lop_cn, round_even((f.fixed_salary + o.overtime_pay) / nullif(r.revenue, 0) * 100 * 100, 0) / 100 AS pct
  FROM fixed f JOIN overtime_branch o ON o.lop_cn = f.lop_cn JOIN rev_branch r ON r.lop_cn = f.lop_cn)
SELECT CAST(lop_cn AS VARCHAR) AS category, pct AS value,
       CASE WHEN pct IS NULL THEN NULL ELSE format('{:.2f}', pct) || '%' END AS label
FROM ratio
