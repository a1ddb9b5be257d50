SELECT user_id, (sum(started_ads_preroll) + sum(started_ads_midroll))::BIGINT AS ads
FROM video_views
GROUP BY ALL
