SELECT user_id, entitlement_id, base_date, total_duration_sec,
       (loaded_at::DATE - base_date)::INTEGER AS days_late
FROM video_views
WHERE days_late >= 2
