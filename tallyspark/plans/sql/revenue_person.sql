done_ AS (SELECT 1)
SELECT staff_id, fullname, revenue FROM rev_person
