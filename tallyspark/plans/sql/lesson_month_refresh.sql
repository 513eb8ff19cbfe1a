stored AS (
  SELECT id, updated_at, CAST(date_trunc('month', date_created) AS DATE) AS month
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS place
        FROM lesson_details WHERE updated_at < TIMESTAMP '$as_of' + INTERVAL 1 DAY) WHERE place = 1),
latest AS (SELECT id, updated_at, CAST(date_trunc('month', date_created) AS DATE) AS month FROM les),
changes AS (
  SELECT l.id, s.month AS was_in, l.month AS is_in
  FROM latest l LEFT JOIN stored s ON s.id = l.id WHERE s.id IS NULL OR s.updated_at <> l.updated_at),
touched AS (SELECT was_in AS month FROM changes WHERE was_in IS NOT NULL UNION SELECT is_in FROM changes)
SELECT month, (SELECT count(*) FROM stored s WHERE s.month = t.month) AS rows_before,
       (SELECT count(*) FROM latest l WHERE l.month = t.month) AS rows_after,
       (SELECT count(*) FROM changes WHERE is_in = t.month AND was_in IS NULL) AS added,
       (SELECT count(*) FROM changes WHERE is_in = t.month AND was_in = t.month) AS corrected,
       (SELECT count(*) FROM changes WHERE is_in = t.month AND was_in <> t.month) AS moved_in,
       (SELECT count(*) FROM changes WHERE was_in = t.month AND is_in <> t.month) AS moved_out
FROM touched t
