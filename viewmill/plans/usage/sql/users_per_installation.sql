SELECT session_installation_id, count(DISTINCT user_id) AS users
FROM screen_views
WHERE market = 'DE' AND base_date > DATE '2022-12-31' AND NOT is_arbitrage_traffic
GROUP BY ALL
