SELECT device_platform AS platform, base_date AS viewing_day,
       sum(total_duration_sec)::BIGINT AS seconds
FROM video_views
WHERE total_duration_sec IS NOT NULL AND base_date >= DATE '2024-10-01'
GROUP BY ALL
