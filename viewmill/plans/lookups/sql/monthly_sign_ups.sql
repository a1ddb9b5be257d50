SELECT last_day(created_at) AS month_end, count(*) AS sign_ups FROM account_created GROUP BY ALL
