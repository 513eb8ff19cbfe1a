snap AS (
  SELECT 'staff' AS source, (SELECT count(*) FROM staff) AS rows_read,
         (SELECT count(DISTINCT id) FROM staff) AS rows_current,
         (SELECT count(*) FROM staff WHERE id IS NULL) AS rows_quarantined
  UNION ALL SELECT 'classes', (SELECT count(*) FROM classes), (SELECT count(DISTINCT lop_id) FROM classes),
         (SELECT count(*) FROM classes WHERE lop_id IS NULL)
  UNION ALL SELECT 'students', (SELECT count(*) FROM students), (SELECT count(DISTINCT hv_id) FROM students),
         (SELECT count(*) FROM students WHERE hv_id IS NULL)
  UNION ALL SELECT 'contracts', (SELECT count(*) FROM contracts), (SELECT count(DISTINCT ketoan_id) FROM contracts),
         (SELECT count(*) FROM contracts WHERE ketoan_id IS NULL)
  UNION ALL SELECT 'class_schedules', (SELECT count(*) FROM class_schedules), (SELECT count(DISTINCT id) FROM class_schedules),
         (SELECT count(*) FROM class_schedules WHERE id IS NULL)
  UNION ALL SELECT 'attendance', (SELECT count(*) FROM attendance), (SELECT count(DISTINCT id) FROM attendance),
         (SELECT count(*) FROM attendance WHERE id IS NULL)
  UNION ALL SELECT 'lesson_details', (SELECT count(*) FROM lesson_details), (SELECT count(DISTINCT id) FROM lesson_details),
         (SELECT count(*) FROM lesson_details WHERE id IS NULL)
  UNION ALL SELECT 'student_statuses', (SELECT count(*) FROM student_statuses), (SELECT count(DISTINCT id) FROM student_statuses),
         (SELECT count(*) FROM student_statuses WHERE id IS NULL))
SELECT * FROM snap
