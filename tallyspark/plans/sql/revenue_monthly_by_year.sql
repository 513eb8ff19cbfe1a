rows_ AS (
  SELECT c.lop_cn, CAST(date_trunc('month', l.date_created) AS DATE) AS month, coalesce(l.price, 0) AS price
  FROM les l JOIN classes c ON c.lop_id = l.lop_id
  WHERE l.date_created >= CAST(DATE '$start' AS TIMESTAMP)
    AND l.date_created < CAST(DATE '$end' + INTERVAL 1 DAY AS TIMESTAMP)
    AND l.gv_id IS NOT NULL AND c.lop_cn IS NOT NULL),
per AS (SELECT lop_cn, month, sum(price) AS revenue FROM rows_ GROUP BY ALL),
months AS (
  SELECT CAST(d AS DATE) AS month FROM generate_series(date_trunc('month', DATE '$start'),
                                                       date_trunc('month', DATE '$end'), INTERVAL 1 MONTH) g(d))
SELECT b.lop_cn, m.month, coalesce(p.revenue, 0) AS revenue
FROM (SELECT DISTINCT lop_cn FROM per) b CROSS JOIN months m
LEFT JOIN per p ON p.lop_cn = b.lop_cn AND p.month = m.month
