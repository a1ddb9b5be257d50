SELECT market, device_id, min(event_time) AS first_seen FROM tracker_views GROUP BY ALL
