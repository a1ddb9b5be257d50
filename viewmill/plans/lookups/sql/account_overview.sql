-- uses: active_days, new_users, heavy_viewers
SELECT *
FROM (SELECT DISTINCT user_id FROM user_factsheet WHERE user_id IS NOT NULL)
LEFT JOIN active_days USING (user_id)
LEFT JOIN new_users USING (user_id)
LEFT JOIN heavy_viewers USING (user_id)
