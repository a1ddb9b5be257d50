SELECT user_id, trim(user_id, ' ') AS trimmed_id, count(*) AS view_rows
FROM video_views
WHERE user_id LIKE ' %' OR user_id LIKE '% '
GROUP BY ALL
