-- uses: latest_consent
WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, device_id
    FROM tracker_views
    WHERE market = 'DE' AND user_id IS NOT NULL
), nearest(user_id, hops, nearest_refuser) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM latest_consent WHERE NOT amazon_audiences
    UNION ALL
    SELECT b.user_id, min(n.hops) + 1, min(n.nearest_refuser)
    FROM nearest n JOIN links a ON a.user_id = n.user_id JOIN links b ON b.device_id = a.device_id
    WHERE NOT EXISTS (FROM recurring.nearest done WHERE done.user_id = b.user_id)
    GROUP BY b.user_id
)
SELECT * FROM (SELECT DISTINCT user_id FROM links) LEFT JOIN nearest USING (user_id)
