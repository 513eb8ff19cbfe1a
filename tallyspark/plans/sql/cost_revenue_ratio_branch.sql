fixed AS (SELECT lop_cn, sum(allocated) AS fixed_salary FROM allocation WHERE lop_cn IS NOT NULL GROUP BY lop_cn)
SELECT f.lop_cn, f.fixed_salary, o.overtime_pay, f.fixed_salary + o.overtime_pay AS total_cost, r.revenue,
       round_even((f.fixed_salary + o.overtime_pay) / nullif(r.revenue, 0) * 100 * 100, 0) / 100 AS cost_revenue_pct
FROM fixed f JOIN overtime_branch o ON o.lop_cn = f.lop_cn JOIN rev_branch r ON r.lop_cn = f.lop_cn
