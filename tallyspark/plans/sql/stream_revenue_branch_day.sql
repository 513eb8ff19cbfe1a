done_ AS (SELECT 1)
SELECT c.lop_cn, CAST(l.date_created AS DATE) AS day, sum(coalesce(l.price, 0)) AS revenue, count(*) AS lesson_rows
FROM les l JOIN classes c ON c.lop_id = l.lop_id WHERE c.lop_cn IS NOT NULL GROUP BY ALL
