-- uses: device_user_map
SELECT m.market, m.device_id, m.user_id, count(e.market) AS anonymous_events
FROM device_user_map m
LEFT JOIN tracker_views e ON e.market = m.market AND e.device_id = m.device_id AND e.user_id IS NULL
GROUP BY ALL
