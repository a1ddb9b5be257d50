SELECT user_id, base_date, count(*) AS view_rows, count(DISTINCT entitlement_id) AS entitlements,
       sum(total_duration_sec)::BIGINT AS watch_seconds, max(loaded_at) AS last_loaded_at
FROM video_views
WHERE user_id IS NOT NULL AND base_date IS NOT NULL
GROUP BY ALL
