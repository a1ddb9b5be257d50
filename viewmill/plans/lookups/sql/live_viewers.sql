SELECT DISTINCT user_id, true AS watches_live FROM video_views WHERE livestream_type <> 'odc'
