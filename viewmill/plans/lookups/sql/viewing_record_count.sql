SELECT count(*) AS view_rows FROM video_views
