-- The figures that the daily reach summaries estimate.
SELECT device_platform, window_days, count(DISTINCT user_id) AS viewers,
       count(DISTINCT entitlement_id) AS playbacks
FROM video_views
JOIN (SELECT unnest([14, 30, 45, 60, 90]) AS window_days)
    ON base_date >= DATE '2024-10-31' - window_days
WHERE device_platform IS NOT NULL
GROUP BY window_days, ROLLUP (device_platform)
