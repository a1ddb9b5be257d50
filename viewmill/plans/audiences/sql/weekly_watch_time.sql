-- The last week's watch time of the main market's accounts, per platform.
SELECT user_id, device_platform, sum(total_duration_sec)::BIGINT AS duration
FROM video_views
WHERE starts_with(user_id, 'JNDE') AND base_date > DATE '2024-10-24'
GROUP BY ALL
