SELECT user_id, count(DISTINCT device_id) AS devices
FROM tracker_views
WHERE user_id IS NOT NULL
GROUP BY ALL
HAVING devices >= 3
