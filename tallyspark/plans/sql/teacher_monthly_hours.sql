th AS (
  SELECT a.giaovien AS staff_id, CAST(date_trunc('month', a.date_created) AS DATE) AS month,
         CASE WHEN hour(a.created_at) * 60 + minute(a.created_at) >= 360
               AND hour(a.created_at) * 60 + minute(a.created_at) < 1080 THEN 'Sáng' ELSE 'Tối' END AS day_part,
         CASE WHEN isodow(a.created_at) >= 6 THEN 'weekend' ELSE 'weekdays' END AS weekend, a.sogio
  FROM att a JOIN staff s ON s.id = a.giaovien)
SELECT staff_id, month, day_part, weekend, count(*) AS sessions, coalesce(sum(sogio), 0) AS hours
FROM th GROUP BY ALL
