whole AS (
  SELECT c.lop_cn, sum(coalesce(l.price, 0)) AS revenue
  FROM les l JOIN classes c ON c.lop_id = l.lop_id
  WHERE l.date_created >= CAST(DATE '$start' AS TIMESTAMP)
    AND l.date_created < CAST(DATE '$end' + INTERVAL 1 DAY AS TIMESTAMP)
    AND l.gv_id IS NOT NULL AND c.lop_cn IS NOT NULL
  GROUP BY c.lop_cn)
SELECT lop_cn, revenue FROM whole
