-- The screen views that count for active users.
SELECT *, last_day(base_date) AS month_end, coalesce(user_id, session_installation_id) AS visitor
FROM screen_views
WHERE base_date > DATE '2024-03-31' AND NOT is_arbitrage_traffic
