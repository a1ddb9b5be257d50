WITH sheet AS (
    SELECT user_id, max(total_video_views) AS sheet_views, max(total_watchtime_sec) AS sheet_seconds
    FROM user_factsheet
    WHERE take_seconds_rule = 'all' AND user_id IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT user_id, count(DISTINCT entitlement_id) AS plays, sum(total_duration_sec) AS seconds
    FROM video_views
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, sheet_views, sheet_seconds, coalesce(plays, 0) AS counted_views,
       coalesce(seconds, 0)::BIGINT AS counted_seconds,
       CASE WHEN sheet.user_id IS NULL THEN 'no_factsheet'
            WHEN counted.user_id IS NULL THEN 'no_views'
            WHEN sheet_views IS NULL OR sheet_seconds IS NULL THEN 'incomplete'
            WHEN sheet_views < counted_views OR sheet_seconds < counted_seconds THEN 'behind'
            ELSE 'ok' END AS status
FROM sheet FULL JOIN counted USING (user_id)
