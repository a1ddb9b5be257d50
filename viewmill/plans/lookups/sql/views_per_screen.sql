SELECT market, screen_name, count(*) AS view_count FROM screen_views GROUP BY ALL
