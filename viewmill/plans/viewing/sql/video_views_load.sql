SELECT CASE WHEN base_date IS NULL THEN 'no_date'
            WHEN total_duration_sec < 0 OR started_ads_preroll < 0 OR started_ads_midroll < 0
                THEN 'negative_value'
            ELSE 'loaded' END AS status,
       base_date, count(*) AS n_rows, sum(total_duration_sec)::BIGINT AS watch_seconds
FROM video_views
GROUP BY ALL
