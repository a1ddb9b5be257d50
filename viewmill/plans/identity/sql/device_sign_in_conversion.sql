WITH events AS (
    SELECT *, min(event_time) OVER (PARTITION BY market, device_id) AS first_seen
    FROM tracker_views
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
), devices AS (
    SELECT market, first_seen,
           min(epoch(event_time - first_seen)) FILTER (user_id IS NOT NULL) AS wait
    FROM events
    GROUP BY market, device_id, first_seen
    HAVING count(user_id) FILTER (event_time = first_seen) = 0
)
SELECT market, last_day(first_seen) AS month_end, count(*) AS devices, count(wait) AS converted,
       median(wait) AS median_wait_sec
FROM devices
GROUP BY ALL
