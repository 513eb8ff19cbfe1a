cost AS (
  SELECT id_gg, sum(v) AS cost FROM (
    SELECT id_gg, pay AS v FROM matched WHERE status = 'out'
    UNION ALL SELECT id_gg, allocated FROM allocation) x
  GROUP BY id_gg),
both_ AS (
  SELECT coalesce(c.id_gg, r.staff_id) AS id_gg, coalesce(c.cost, 0) AS cost, coalesce(r.revenue, 0) AS revenue
  FROM cost c FULL OUTER JOIN rev_person r ON r.staff_id = c.id_gg)
SELECT b.id_gg, s.fullname, b.cost, b.revenue,
       round_even(b.cost / nullif(b.revenue, 0) * 100 * 100, 0) / 100 AS cost_revenue_pct
FROM both_ b LEFT JOIN staff s ON s.id = b.id_gg
