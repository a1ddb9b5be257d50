-- uses: session_screen_index
SELECT base_date, base_date::TIMESTAMP AS day_start, count(*) AS screen_views
FROM session_screen_index
WHERE market = 'CH' AND screen_index = 1 AND screen_name = 'For You'
GROUP BY ALL
ORDER BY base_date NULLS LAST
