done_ AS (SELECT 1)
SELECT lop_cn, revenue FROM rev_branch
