a AS (SELECT lop_id, CAST(date_created AS DATE) AS day, count(*) AS checkins, coalesce(sum(sogio), 0) AS checkin_hours,
             list(giaovien) AS teachers FROM att GROUP BY 1, 2),
l AS (SELECT lop_id, CAST(date_created AS DATE) AS day, count(*) AS lesson_rows, coalesce(sum(price), 0) AS revenue,
             list(gv_id) FILTER (WHERE gv_id IS NOT NULL) AS teachers FROM les GROUP BY 1, 2),
d AS (SELECT coalesce(a.lop_id, l.lop_id) AS lop_id, coalesce(a.day, l.day) AS day, checkins, checkin_hours, lesson_rows, revenue,
             coalesce(list_has_any(a.teachers, l.teachers), false) AS same
      FROM a FULL JOIN l ON a.lop_id IS NOT DISTINCT FROM l.lop_id AND a.day IS NOT DISTINCT FROM l.day)
SELECT d.lop_id, d.day, c.lop_cn, coalesce(checkins, 0) AS checkins, coalesce(checkin_hours, 0) AS checkin_hours,
       coalesce(lesson_rows, 0) AS lesson_rows, coalesce(revenue, 0) AS revenue,
       CASE WHEN lesson_rows IS NULL THEN 'no_lesson' WHEN checkins IS NULL THEN 'no_checkin'
            WHEN same THEN 'matched' ELSE 'other_teacher' END AS finding
FROM d LEFT JOIN classes c ON c.lop_id = d.lop_id
