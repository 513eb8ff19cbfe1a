daily AS (
  SELECT CAST(l.date_created AS DATE) AS day, sum(l.price0) AS revenue
  FROM lesson_period l JOIN classes c ON c.lop_id = l.lop_id
  WHERE c.lop_cn = $branch GROUP BY 1)
SELECT day, revenue FROM daily
