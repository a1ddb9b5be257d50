SELECT base_date, count(nullif(livestream_type, 'odc')) AS live, count(media_id) AS on_demand,
       count(*) - count(user_id) AS anonymous
FROM video_views
GROUP BY ALL
