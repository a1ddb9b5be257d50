SELECT market, count(DISTINCT coalesce(user_id, session_installation_id)) AS visitors
FROM screen_views
GROUP BY ALL
