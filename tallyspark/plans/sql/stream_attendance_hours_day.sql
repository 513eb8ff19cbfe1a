done_ AS (SELECT 1)
SELECT giaovien, CAST(date_created AS DATE) AS day, count(*) AS sessions, coalesce(sum(sogio), 0) AS hours
FROM att GROUP BY ALL
