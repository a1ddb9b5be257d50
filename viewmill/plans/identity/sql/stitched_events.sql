-- uses: device_user_map
SELECT market, e.user_id, device_id, distinct_id, event_time,
       coalesce(owner.user_id, e.user_id, device_id) AS resolved_id
FROM tracker_views e LEFT JOIN device_user_map owner USING (market, device_id)
