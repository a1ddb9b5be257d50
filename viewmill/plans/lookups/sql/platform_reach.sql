SELECT device_platform, count(DISTINCT user_id) AS viewers,
       count(DISTINCT entitlement_id) AS playbacks
FROM video_views
GROUP BY ALL
