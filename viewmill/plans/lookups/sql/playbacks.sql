SELECT user_id, entitlement_id, base_date, total_duration_sec FROM video_views
