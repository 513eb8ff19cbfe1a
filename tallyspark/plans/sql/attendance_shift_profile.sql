sp AS (
  SELECT c.lop_cn, isodow(a.created_at) - 1 AS weekday,
    CASE WHEN hour(a.created_at) * 60 + minute(a.created_at) >= 1170 THEN 6
         WHEN hour(a.created_at) * 60 + minute(a.created_at) >= 1080 THEN 5
         WHEN hour(a.created_at) * 60 + minute(a.created_at) >= 930 THEN 4
         WHEN hour(a.created_at) * 60 + minute(a.created_at) >= 810 THEN 3
         WHEN hour(a.created_at) * 60 + minute(a.created_at) >= 630 THEN 2
         WHEN hour(a.created_at) * 60 + minute(a.created_at) >= 390 THEN 1 END AS shift,
    a.sogio, CAST(a.created_at AS DATE) > CAST(a.date_created AS DATE) AS late
  FROM att a LEFT JOIN classes c ON c.lop_id = a.lop_id)
SELECT lop_cn, weekday, shift, count(*) AS sessions, coalesce(sum(sogio), 0) AS hours,
       count(*) FILTER (WHERE late) AS late_entries
FROM sp GROUP BY ALL
