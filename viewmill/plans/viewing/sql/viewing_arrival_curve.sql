WITH delays AS (
    SELECT device_platform, (loaded_at::DATE - base_date)::INTEGER AS days_late,
           cume_dist() OVER (PARTITION BY device_platform ORDER BY days_late) AS share_loaded
    FROM video_views
    WHERE base_date IS NOT NULL
)
SELECT device_platform, days_late, count(*) AS view_rows, share_loaded FROM delays GROUP BY ALL
