done_ AS (SELECT 1)
SELECT * FROM hrs
