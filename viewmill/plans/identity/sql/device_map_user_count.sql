WITH sightings AS (SELECT DISTINCT user_id, device_id FROM tracker_views WHERE market = 'DE')
SELECT count(DISTINCT coalesce(other.user_id, device_id)) AS users
FROM sightings LEFT JOIN sightings other USING (device_id)
