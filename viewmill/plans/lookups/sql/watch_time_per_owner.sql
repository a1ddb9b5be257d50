SELECT content_owner, sum(total_duration_sec)::BIGINT AS watch_seconds FROM video_views GROUP BY ALL
