up AS (
  SELECT k.*, s.id IS NOT NULL AS known_staff, c.lop_id IS NOT NULL AS known_class,
         p.ho_va_ten AS pay_name, g.ho_va_ten AS slot_name, g.status
  FROM (SELECT a.giaovien, a.lop_id, a.sogio, isodow(a.created_at) - 1 AS weekday,
          CASE WHEN hour(a.created_at) * 60 + minute(a.created_at) >= 1170 THEN 6
               WHEN hour(a.created_at) * 60 + minute(a.created_at) >= 1080 THEN 5
               WHEN hour(a.created_at) * 60 + minute(a.created_at) >= 930 THEN 4
               WHEN hour(a.created_at) * 60 + minute(a.created_at) >= 810 THEN 3
               WHEN hour(a.created_at) * 60 + minute(a.created_at) >= 630 THEN 2
               WHEN hour(a.created_at) * 60 + minute(a.created_at) >= 390 THEN 1 END AS shift
        FROM att a
        WHERE a.date_created >= CAST(DATE '$start' AS TIMESTAMP) AND a.date_created <= CAST(DATE '$end' AS TIMESTAMP)) k
  LEFT JOIN staff s ON s.id = k.giaovien
  LEFT JOIN (SELECT DISTINCT lop_id FROM classes) c ON c.lop_id = k.lop_id
  LEFT JOIN (SELECT DISTINCT ON (id_gg) id_gg, ho_va_ten FROM prorated) p ON p.id_gg = k.giaovien
  LEFT JOIN grid g ON g.ho_va_ten = p.ho_va_ten AND g.id_gg = k.giaovien AND g.shift = k.shift AND g.weekday = k.weekday),
reasons AS (
  SELECT CASE WHEN NOT known_staff THEN 'unknown_teacher' WHEN NOT known_class THEN 'unknown_class'
              WHEN shift IS NULL THEN 'no_shift' WHEN pay_name IS NULL THEN 'no_pay_record'
              WHEN slot_name IS NULL THEN 'no_roster_slot' WHEN status IS NULL THEN 'blank_slot'
              ELSE 'reached' END AS reason, sogio
  FROM up)
SELECT reason, count(*) AS rows, coalesce(sum(sogio), 0) AS hours FROM reasons GROUP BY reason
