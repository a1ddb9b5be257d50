-- uses: organic_views
WITH tracked AS (
    SELECT DISTINCT market, last_day(event_time) AS month_end, user_id, true AS in_tracker
    FROM tracker_views
    WHERE user_id IS NOT NULL AND event_time >= TIMESTAMP '2024-04-01 00:00:00'
), logged AS (
    SELECT DISTINCT market, month_end, user_id, true AS in_log
    FROM organic_views
    WHERE user_id IS NOT NULL
)
SELECT market, month_end, count(*) FILTER (in_tracker AND in_log) AS in_both,
       count(*) FILTER (in_log IS NULL) AS tracker_only,
       count(*) FILTER (in_tracker IS NULL) AS baseline_only, in_both / count(*) AS agreement
FROM tracked FULL JOIN logged USING (market, month_end, user_id)
GROUP BY market, month_end
