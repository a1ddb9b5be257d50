-- uses: profile_consents, weekly_watch_time
WITH grid AS (
    SELECT *
    FROM (SELECT DISTINCT device_platform
          FROM video_views
          WHERE base_date > DATE '2024-10-24' AND device_platform IS NOT NULL),
         (SELECT unnest([3600, 7200, 14400, 28800]) AS min_seconds),
         (SELECT unnest(['amazon_audiences', 'google_ads_audiences', 'google_enhanced_audiences',
                         'meta_custom_audiences', 'braze']) AS destination)
)
SELECT g.*, count(DISTINCT w.user_id) AS viewers, count(DISTINCT c.user_id) AS reachable_users
FROM grid g
LEFT JOIN weekly_watch_time w ON w.device_platform = g.device_platform AND duration >= min_seconds
LEFT JOIN profile_consents c ON c.user_id = w.user_id AND c.destination = g.destination
GROUP BY ALL
