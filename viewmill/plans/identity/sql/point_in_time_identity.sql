WITH sign_ins AS (
    SELECT market, device_id, event_time, min(user_id) AS last_user
    FROM tracker_views
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT e.market, user_id, e.device_id, distinct_id, e.event_time,
       coalesce(user_id, last_user, e.device_id) AS resolved_id,
       CASE WHEN user_id IS NOT NULL THEN 'own' WHEN last_user IS NOT NULL THEN 'last_sign_in'
            WHEN e.device_id IS NOT NULL THEN 'device' ELSE 'none' END AS basis
FROM tracker_views e
ASOF LEFT JOIN sign_ins s
    ON e.market = s.market AND e.device_id = s.device_id AND e.event_time >= s.event_time
