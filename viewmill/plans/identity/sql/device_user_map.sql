SELECT market, user_id, device_id, min(event_time) AS first_event_time
FROM tracker_views
WHERE user_id IS NOT NULL
GROUP BY ALL
