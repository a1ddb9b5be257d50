-- uses: weekly_watch_time
SELECT user_id, duration FROM weekly_watch_time WHERE device_platform = 'ott' AND duration >= 14400
