SELECT window_days, DATE '2024-10-31' - window_days AS first_day, count(*) AS sign_ups
FROM account_created
JOIN (SELECT unnest([14, 30, 45, 60, 90]) AS window_days)
    ON created_at::DATE >= DATE '2024-10-31' - window_days
GROUP BY ALL
