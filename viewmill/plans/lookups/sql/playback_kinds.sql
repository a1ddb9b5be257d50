SELECT user_id, entitlement_id, base_date, total_duration_sec,
       CASE WHEN livestream_type <> 'odc' THEN if(media_id IS NULL, 'live', 'both')
            WHEN media_id IS NOT NULL THEN 'vod' END AS kind
FROM video_views
