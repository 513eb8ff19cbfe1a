done_ AS (SELECT 1)
SELECT ketoan_coso, transfer_fee FROM fee_branch
