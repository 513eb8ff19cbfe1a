v AS (SELECT DISTINCT ON (id, updated_at) * FROM lesson_details),
f AS (SELECT id, min(updated_at) AS first FROM v GROUP BY id)
SELECT CAST(v.created_at AS DATE) AS arrival_day, count(*) AS received,
       count(*) FILTER (WHERE v.created_at > v.date_created + INTERVAL 7 DAY) AS late,
       count(*) FILTER (WHERE v.updated_at <> f.first) AS corrections
FROM v JOIN f USING (id) GROUP BY ALL
