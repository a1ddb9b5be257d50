SELECT count(*) AS total_rows, count(DISTINCT user_id) AS distinct_user_id
FROM user_factsheet
WHERE take_seconds_rule = 'all'
