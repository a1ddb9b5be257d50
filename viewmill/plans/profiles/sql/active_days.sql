SELECT user_id, count(DISTINCT base_date) AS active_days_last_14d
FROM screen_views
WHERE market = 'DE' AND base_date >= DATE '2024-10-17'
GROUP BY ALL
