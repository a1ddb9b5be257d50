SELECT market, user_id, ingestion_ntz AS event_time, screen_name, 'baseline' AS source
FROM screen_views
UNION ALL
SELECT market, user_id, event_time, NULL, 'tracker' FROM tracker_views
