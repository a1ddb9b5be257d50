-- uses: edition_engagement
WITH metrics AS (SELECT * EXCLUDE (edition) FROM edition_engagement WHERE edition = 'current')
SELECT w.*, m.* EXCLUDE (user_id, window_days)
FROM (SELECT user_id, unnest([14, 30, 45, 60, 90]) AS window_days
      FROM (SELECT DISTINCT user_id FROM metrics)) w
LEFT JOIN metrics m ON m.user_id IS NOT DISTINCT FROM w.user_id AND m.window_days = w.window_days
