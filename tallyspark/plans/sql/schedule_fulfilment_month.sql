days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '$start', DATE '$end', INTERVAL 1 DAY) g(d)),
facts AS (
  SELECT c.lop_id, c.lop_cn, day,
    EXISTS (SELECT 1 FROM class_schedules s WHERE s.lop_id = c.lop_id AND s.weekday = isodow(day) - 1
            AND CAST(s.created_at AS DATE) <= day) AS planned,
    EXISTS (SELECT 1 FROM att a WHERE a.lop_id = c.lop_id AND CAST(a.date_created AS DATE) = day) AS taught
  FROM classes c, days WHERE c.lop_status IN (2, 4) AND c.deleted_at IS NULL)
SELECT lop_id, CAST(date_trunc('month', day) AS DATE) AS month, lop_cn, count(*) FILTER (WHERE planned) AS scheduled,
       count(*) FILTER (WHERE planned AND taught) AS held, count(*) FILTER (WHERE planned AND NOT taught) AS missed,
       count(*) FILTER (WHERE taught AND NOT planned) AS extra
FROM facts WHERE planned OR taught GROUP BY ALL
