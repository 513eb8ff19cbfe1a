people AS (
  SELECT trim(regexp_replace(nfc_normalize(fullname), '\s+', ' ', 'g')) AS name, id FROM staff),
nameless AS (
  SELECT 'pay_records' AS source, ho_va_ten FROM pay_records WHERE id_gg IS NULL AND ma_giao_vien <> ''
  UNION ALL SELECT 'rosters', ho_va_ten FROM rosters WHERE id_gg IS NULL),
named AS (
  SELECT source, trim(regexp_replace(nfc_normalize(ho_va_ten), '\s+', ' ', 'g')) AS name, count(*) AS sheet_rows
  FROM nameless WHERE ho_va_ten IS NOT NULL GROUP BY ALL)
SELECT n.source, n.name, n.sheet_rows, count(DISTINCT p.id) AS candidates,
       CASE WHEN count(DISTINCT p.id) = 1 THEN min(p.id) END AS staff_id
FROM named n LEFT JOIN people p ON p.name = n.name AND n.name <> '' GROUP BY ALL
