taught AS (
  SELECT k.lop_cn, c.hv_id, CAST(date_trunc('month', l.date_created) AS DATE) AS month, coalesce(l.price, 0) AS price
  FROM les l JOIN classes k ON k.lop_id = l.lop_id JOIN con c ON c.ketoan_id = l.ketoan_id
  WHERE k.lop_cn IS NOT NULL AND c.hv_id IN (SELECT hv_id FROM live_students)),
started AS (SELECT lop_cn, hv_id, min(month) AS cohort FROM taught GROUP BY ALL),
ages AS (
  SELECT t.lop_cn, s.cohort, CAST(date_diff('month', s.cohort, t.month) AS INTEGER) AS age,
         count(DISTINCT t.hv_id) AS students, sum(t.price) AS revenue
  FROM taught t JOIN started s ON s.lop_cn = t.lop_cn AND s.hv_id = t.hv_id GROUP BY ALL)
SELECT a.lop_cn, a.cohort, a.age, a.students, a.students / z.students AS share, a.revenue
FROM ages a JOIN ages z ON z.lop_cn = a.lop_cn AND z.cohort = a.cohort AND z.age = 0
