-- uses: reachable_accounts, active_days, new_users, edition_metric_cells, profile_metric_names
WITH slots AS (SELECT DISTINCT user_id, column_name FROM reachable_accounts, profile_metric_names),
viewing AS (
    SELECT user_id, list(value ORDER BY column_name) AS window_metrics
    FROM slots
    LEFT JOIN (FROM edition_metric_cells WHERE edition = 'current') USING (user_id, column_name)
    GROUP BY ALL
)
SELECT user_id, email_hash, total_video_views, total_watchtime_sec, active_days_last_14d,
       new_user_last_14d, window_metrics, amazon_audiences, google_ads_audiences,
       google_enhanced_audiences, meta_custom_audiences, braze
FROM reachable_accounts
JOIN viewing USING (user_id)
LEFT JOIN active_days USING (user_id)
LEFT JOIN new_users USING (user_id)
