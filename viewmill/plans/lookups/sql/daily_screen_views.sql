SELECT base_date, count(*) AS view_count
FROM screen_views
GROUP BY ALL
ORDER BY base_date NULLS LAST
