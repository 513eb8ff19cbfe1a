live AS (SELECT * FROM con WHERE deleted_at IS NULL AND ketoan_coso IS NOT NULL AND remaining_time IS NOT NULL
                             AND ketoan_tientrengio IS NOT NULL),
used AS (SELECT ketoan_id, sum(giohoc) AS used FROM les GROUP BY 1),
moves AS (
  SELECT ketoan_coso, created_at AS moved, remaining_time * ketoan_tientrengio AS sold, 0 AS earned, 0 AS released FROM live
  UNION ALL
  SELECT c.ketoan_coso, l.date_created, 0, coalesce(l.giohoc, 0) * c.ketoan_tientrengio, 0 FROM live c JOIN les l ON l.ketoan_id = c.ketoan_id
  UNION ALL
  SELECT c.ketoan_coso, c.date_end, 0, 0, (c.remaining_time - coalesce(u.used, 0)) * c.ketoan_tientrengio
  FROM live c LEFT JOIN used u ON u.ketoan_id = c.ketoan_id
  WHERE c.ketoan_active = 5 AND c.remaining_time - coalesce(u.used, 0) > 0),
monthly AS (SELECT ketoan_coso, CAST(date_trunc('month', moved) AS DATE) AS month, sum(sold) AS sold, sum(earned) AS earned,
                   sum(released) AS released FROM moves WHERE moved IS NOT NULL GROUP BY 1, 2),
months AS (SELECT ketoan_coso, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM monthly GROUP BY 1),
dense AS (SELECT d.ketoan_coso, d.month, coalesce(sold, 0) AS sold, coalesce(earned, 0) AS earned, coalesce(released, 0) AS released
          FROM months d LEFT JOIN monthly m ON m.ketoan_coso = d.ketoan_coso AND m.month = d.month),
closed_months AS (SELECT *, sum(sold - earned - released) OVER (PARTITION BY ketoan_coso ORDER BY month) AS closing FROM dense)
SELECT ketoan_coso, month, closing - (sold - earned - released) AS opening, sold, earned, released, closing FROM closed_months
