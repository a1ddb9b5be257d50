-- Seconds watched per platform and day, over the last :days days before :as_of.
SELECT device_platform, base_date, sum(total_duration_sec)
FROM video_views
WHERE total_duration_sec IS NOT NULL
  AND base_date >= date_sub(CAST(:as_of AS DATE), CAST(:days AS INT))
GROUP BY device_platform, base_date
