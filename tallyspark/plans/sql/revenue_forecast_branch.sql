history AS (
  SELECT c.lop_cn, CAST(date_trunc('month', l.date_created) AS DATE) AS month, sum(coalesce(l.price, 0)) AS revenue
  FROM les l JOIN classes c ON c.lop_id = l.lop_id WHERE c.lop_cn IS NOT NULL GROUP BY 1, 2),
months AS (
  SELECT CAST(g.m AS DATE) AS month
  FROM generate_series((SELECT min(month) + INTERVAL 12 MONTH FROM history), (SELECT max(month) + INTERVAL 1 MONTH FROM history), INTERVAL 1 MONTH) g(m)),
on_record AS (
  SELECT m.month, l.lop_id, l.date_created, coalesce(l.price, 0) AS price,
         row_number() OVER (PARTITION BY m.month, l.id ORDER BY l.updated_at DESC) AS place
  FROM months m JOIN lesson_details l ON l.updated_at < m.month),
weighted AS (
  SELECT c.lop_cn, r.month, sum(r.price * pow(0.6, date_diff('month', r.date_created, r.month) - 1)) AS amount
  FROM on_record r JOIN classes c ON c.lop_id = r.lop_id
  WHERE r.place = 1 AND r.date_created < r.month AND r.date_created >= r.month - INTERVAL 12 MONTH GROUP BY 1, 2),
lengths AS (
  SELECT m.month, sum(pow(0.6, g.i - 1) * day(last_day(m.month - to_months(CAST(g.i AS INTEGER))))) AS days
  FROM months m, generate_series(1, 12) g(i) GROUP BY 1)
SELECT b.lop_cn, m.month, greatest(coalesce(w.amount, 0) / n.days * day(last_day(m.month)), 0) AS forecast,
       CASE WHEN m.month <= (SELECT max(month) FROM history) THEN coalesce(h.revenue, 0) END AS actual
FROM months m CROSS JOIN (SELECT DISTINCT lop_cn FROM history) b
JOIN lengths n ON n.month = m.month
LEFT JOIN weighted w ON w.month = m.month AND w.lop_cn = b.lop_cn
LEFT JOIN history h ON h.month = m.month AND h.lop_cn = b.lop_cn
