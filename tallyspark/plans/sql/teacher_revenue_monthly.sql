tr AS (SELECT * FROM les WHERE gv_id IS NOT NULL)
SELECT gv_id, CAST(date_trunc('month', date_created) AS DATE) AS month, count(*) AS lesson_rows,
       sum(giohoc) AS hours, sum(coalesce(price, 0)) AS revenue, count(DISTINCT ketoan_id) AS contracts
FROM tr GROUP BY ALL
