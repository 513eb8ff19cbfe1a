dup AS (
  SELECT 'attendance' AS source, (SELECT count(*) FROM attendance) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM attendance)) AS distinct_rows,
         (SELECT count(DISTINCT id) FROM attendance) AS ids,
         (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM attendance) GROUP BY id HAVING count(*) >= 2)) AS versioned_ids
  UNION ALL
  SELECT 'lesson_details', (SELECT count(*) FROM lesson_details),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM lesson_details)),
         (SELECT count(DISTINCT id) FROM lesson_details),
         (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM lesson_details) GROUP BY id HAVING count(*) >= 2))
  UNION ALL
  SELECT 'contracts', (SELECT count(*) FROM contracts),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM contracts)),
         (SELECT count(DISTINCT ketoan_id) FROM contracts),
         (SELECT count(*) FROM (SELECT ketoan_id FROM (SELECT DISTINCT * FROM contracts) GROUP BY ketoan_id HAVING count(*) >= 2))
  UNION ALL
  SELECT 'student_statuses', (SELECT count(*) FROM student_statuses),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM student_statuses)),
         (SELECT count(DISTINCT id) FROM student_statuses),
         (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM student_statuses) GROUP BY id HAVING count(*) >= 2)))
SELECT source, rows, distinct_rows, rows - distinct_rows AS repeated_rows, ids, versioned_ids FROM dup
