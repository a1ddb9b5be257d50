-- uses: user_profiles_refresh, profile_metric_names
WITH names AS (
    SELECT ['total_video_views', 'total_watchtime_sec', 'active_days_last_14d']
           || list(column_name ORDER BY column_name) AS all_names
    FROM profile_metric_names
), cells AS (
    SELECT unnest(all_names) AS column_name,
           unnest([total_video_views, total_watchtime_sec, active_days_last_14d]
                  || window_metrics)::DOUBLE AS value
    FROM names LEFT JOIN user_profiles_refresh ON true
)
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM cells
GROUP BY ALL
