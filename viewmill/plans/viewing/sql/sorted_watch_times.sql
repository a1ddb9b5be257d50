-- The users' totals whose percentiles the watch time report estimates.
SELECT device_platform, window_days, list(seconds ORDER BY seconds) AS totals
FROM (SELECT device_platform, window_days, user_id, sum(total_duration_sec)::BIGINT AS seconds
      FROM video_views
      JOIN (SELECT unnest([14, 30, 45, 60, 90]) AS window_days)
          ON base_date >= DATE '2024-10-31' - window_days
      WHERE user_id IS NOT NULL AND device_platform IS NOT NULL AND total_duration_sec IS NOT NULL
      GROUP BY ALL)
GROUP BY ALL
