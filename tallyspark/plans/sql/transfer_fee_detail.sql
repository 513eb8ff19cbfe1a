det AS (
  SELECT t.id, t.created_at, s.hv_fullname, c.ketoan_coso, t.note, t.is_price,
         0.1 * t.is_price AS fee, t.is_price - 0.1 * t.is_price AS after_fee
  FROM transfer_rows t
  LEFT JOIN closed c ON c.ketoan_id = t.ketoan_id
  LEFT JOIN (SELECT hv_id, hv_fullname FROM students WHERE deleted_at IS NULL AND hv_id <> 737) s
    ON s.hv_id = c.hv_id)
SELECT * FROM det
