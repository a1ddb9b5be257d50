-- uses: email_hashes
SELECT DISTINCT user_id, email_hash, total_video_views, total_watchtime_sec
FROM user_factsheet JOIN email_hashes USING (user_id)
WHERE take_seconds_rule = 'all' AND starts_with(user_id, 'JNDE') AND email_hash <> ''
