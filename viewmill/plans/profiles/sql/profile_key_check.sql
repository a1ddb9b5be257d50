-- uses: reachable_accounts
SELECT count(*) AS total_rows, count(DISTINCT user_id) AS distinct_user_id FROM reachable_accounts
