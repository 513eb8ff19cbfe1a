spans AS (
  SELECT giaovien, CAST(date_created AS DATE) AS day, epoch_us(date_created) AS a,
         epoch_us(date_created) + CAST(round(sogio * 3600000000) AS BIGINT) AS b
  FROM att WHERE sogio > 0),
edges AS (SELECT giaovien, day, a AS t FROM spans UNION SELECT giaovien, day, b FROM spans),
pieces AS (SELECT giaovien, day, t, lead(t) OVER (PARTITION BY giaovien, day ORDER BY t) AS u FROM edges),
covered AS (
  SELECT giaovien, day, sum(u - t) AS us FROM pieces p
  WHERE EXISTS (SELECT 1 FROM spans s WHERE s.giaovien = p.giaovien AND s.day = p.day AND s.a <= p.t AND s.b >= p.u)
  GROUP BY ALL),
claimed AS (SELECT giaovien, day, count(*) AS checkins, sum(b - a) AS us FROM spans GROUP BY ALL)
SELECT giaovien, day, checkins, c.us / 3.6e9 AS claimed_hours, v.us / 3.6e9 AS covered_hours, (c.us - v.us) / 3.6e9 AS double_hours
FROM claimed c JOIN covered v USING (giaovien, day) WHERE c.us > v.us
