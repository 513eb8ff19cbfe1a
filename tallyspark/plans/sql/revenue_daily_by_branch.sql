per AS (
  SELECT CAST(l.date_created AS DATE) AS day, c.lop_cn, sum(l.price0) AS revenue
  FROM lesson_period l JOIN classes c ON c.lop_id = l.lop_id
  WHERE c.lop_cn IS NOT NULL GROUP BY ALL)
SELECT day, sum(revenue) FILTER (WHERE lop_cn = 1) AS branch_1, sum(revenue) FILTER (WHERE lop_cn = 2) AS branch_2,
       sum(revenue) FILTER (WHERE lop_cn = 3) AS branch_3, sum(revenue) FILTER (WHERE lop_cn = 5) AS branch_5,
       sum(revenue) FILTER (WHERE lop_cn NOT IN (1, 2, 3, 5)) AS branch_other
FROM per GROUP BY day
