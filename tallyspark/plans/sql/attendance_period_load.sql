loaded AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM attendance
    WHERE date_created >= CAST(DATE '$start' AS TIMESTAMP) AND date_created <= CAST(DATE '$end' AS TIMESTAMP))
  WHERE rn = 1)
SELECT * FROM loaded
