done_ AS (SELECT 1)
SELECT p.part, p.id_gg, p.ho_va_ten, p.lop_cn, p.overtime, p.allocated, p.cost, r.revenue,
       round_even(p.cost / nullif(r.revenue, 0) * 100 * 100, 0) / 100 AS cost_revenue_pct
FROM person_branch_cost p JOIN rev_branch r ON r.lop_cn = p.lop_cn
