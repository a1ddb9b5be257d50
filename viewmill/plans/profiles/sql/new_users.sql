SELECT DISTINCT distinct_id AS user_id, true AS new_user_last_14d
FROM account_created
WHERE created_at >= TIMESTAMP '2024-10-17 00:00:00'
