refs AS (
  SELECT 'attendance.giaovien' AS reference, giaovien AS v, giaovien IN (SELECT id FROM staff) AS hit FROM attendance
  UNION ALL SELECT 'lesson_details.gv_id', gv_id, gv_id IN (SELECT id FROM staff) FROM lesson_details
  UNION ALL SELECT 'class_schedules.teacher_id', teacher_id, teacher_id IN (SELECT id FROM staff) FROM class_schedules
  UNION ALL SELECT 'pay_records.id_gg', id_gg, id_gg IN (SELECT id FROM staff) FROM pay_records
  UNION ALL SELECT 'rosters.id_gg', id_gg, id_gg IN (SELECT id FROM staff) FROM rosters
  UNION ALL SELECT 'attendance.lop_id', lop_id, lop_id IN (SELECT lop_id FROM classes) FROM attendance
  UNION ALL SELECT 'lesson_details.lop_id', lop_id, lop_id IN (SELECT lop_id FROM classes) FROM lesson_details
  UNION ALL SELECT 'class_schedules.lop_id', lop_id, lop_id IN (SELECT lop_id FROM classes) FROM class_schedules
  UNION ALL SELECT 'student_statuses.lop_id', lop_id, lop_id IN (SELECT lop_id FROM classes) FROM student_statuses
  UNION ALL SELECT 'contracts.hv_id', hv_id, hv_id IN (SELECT hv_id FROM students) FROM contracts
  UNION ALL SELECT 'lesson_details.ketoan_id', ketoan_id, ketoan_id IN (SELECT ketoan_id FROM contracts) FROM lesson_details
  UNION ALL SELECT 'student_statuses.ketoan_id', ketoan_id, ketoan_id IN (SELECT ketoan_id FROM contracts) FROM student_statuses)
SELECT reference, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS null_rows,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT coalesce(hit, false)) AS orphan_rows,
       count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT coalesce(hit, false)) AS orphan_values
FROM refs GROUP BY reference
