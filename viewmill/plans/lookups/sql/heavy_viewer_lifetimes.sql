-- uses: heavy_viewers
SELECT user_id, duration, total_watchtime_sec
FROM heavy_viewers JOIN user_factsheet USING (user_id)
WHERE take_seconds_rule = 'all'
