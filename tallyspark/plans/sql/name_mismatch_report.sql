pay_latest AS (
  SELECT id_gg, ho_va_ten FROM (
    SELECT *, row_number() OVER (PARTITION BY id_gg ORDER BY TRY_CAST(try_strptime(date_affected, '%Y-%m-%d') AS DATE) DESC NULLS LAST,
                                 TRY_CAST(stt AS INTEGER) DESC NULLS LAST) AS rn
    FROM pay_records WHERE id_gg IS NOT NULL) WHERE rn = 1),
roster_latest AS (
  SELECT id_gg, ho_va_ten FROM (
    SELECT *, row_number() OVER (PARTITION BY id_gg ORDER BY d_aff DESC NULLS LAST) AS rn
    FROM ros WHERE id_gg IS NOT NULL) WHERE rn = 1),
names AS (
  SELECT s.id AS staff_id, s.fullname AS staff_name, p.ho_va_ten AS pay_name, r.ho_va_ten AS roster_name
  FROM staff s LEFT JOIN pay_latest p ON p.id_gg = s.id LEFT JOIN roster_latest r ON r.id_gg = s.id
  WHERE p.ho_va_ten IS NOT NULL OR r.ho_va_ten IS NOT NULL),
flags AS (
  SELECT *,
    (pay_name IS NULL OR pay_name = staff_name) AND (roster_name IS NULL OR roster_name = staff_name) AS exact_match,
    (pay_name IS NULL OR regexp_replace(trim(nfc_normalize(pay_name)), '\s+', ' ', 'g')
                         = regexp_replace(trim(nfc_normalize(staff_name)), '\s+', ' ', 'g'))
    AND (roster_name IS NULL OR regexp_replace(trim(nfc_normalize(roster_name)), '\s+', ' ', 'g')
                         = regexp_replace(trim(nfc_normalize(staff_name)), '\s+', ' ', 'g')) AS normal_match
  FROM names)
SELECT * FROM flags WHERE NOT exact_match
