-- uses: show_views
WITH totals AS (
    SELECT date_trunc('week', base_date)::DATE AS week_start, device_platform, show_title,
           count(DISTINCT user_id) AS viewers,
           sum(coalesce(total_duration_sec, 0))::BIGINT AS watch_seconds
    FROM show_views
    WHERE base_date IS NOT NULL AND device_platform IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, device_platform,
       row_number() OVER (PARTITION BY week_start, device_platform
                          ORDER BY viewers DESC, watch_seconds DESC, show_title)::INTEGER
           AS show_rank,
       show_title, viewers, watch_seconds
FROM totals
QUALIFY show_rank <= 10
