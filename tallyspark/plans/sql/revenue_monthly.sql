grp AS (
  SELECT DISTINCT l.ketoan_id, l.lop_id, l.gv_id, l.date_created, l.price
  FROM les l
  WHERE l.date_created >= TIMESTAMP '2023-01-01 00:00:00' AND l.gv_id IS NOT NULL AND l.price IS NOT NULL),
grp_branch AS (
  SELECT c.lop_cn, month(g.date_created) AS month, g.price
  FROM grp g JOIN classes c ON c.lop_id = g.lop_id JOIN staff s ON s.id = g.gv_id
  WHERE c.lop_cn IS NOT NULL),
per AS (SELECT lop_cn, month, sum(price) AS revenue FROM grp_branch WHERE lop_cn = $branch GROUP BY ALL),
months AS (SELECT m AS month, monthname(make_date(2000, m, 1)) AS month_name FROM range(1, 13) r(m))
SELECT b.lop_cn, m.month, m.month_name, coalesce(p.revenue, 0) AS revenue
FROM (SELECT DISTINCT lop_cn FROM per) b CROSS JOIN months m
LEFT JOIN per p ON p.lop_cn = b.lop_cn AND p.month = m.month
