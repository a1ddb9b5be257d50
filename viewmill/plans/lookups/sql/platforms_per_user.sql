SELECT user_id, string_agg(DISTINCT device_platform, ', ' ORDER BY device_platform) AS platforms
FROM video_views
GROUP BY ALL
