vers AS (SELECT DISTINCT ON (ketoan_id, updated_at) * FROM contracts)
SELECT ketoan_id, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current, ketoan_active, ketoan_coso, date_end, deleted_at
FROM vers WINDOW w AS (PARTITION BY ketoan_id ORDER BY updated_at)
