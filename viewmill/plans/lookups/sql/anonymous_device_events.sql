SELECT * EXCLUDE (user_id) FROM tracker_views WHERE user_id IS NULL AND device_id IS NOT NULL
