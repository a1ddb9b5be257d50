-- uses: playbacks
SELECT *
FROM playbacks
ORDER BY total_duration_sec DESC, user_id, entitlement_id, base_date
LIMIT 100
