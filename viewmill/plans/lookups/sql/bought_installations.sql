SELECT market, count(DISTINCT session_installation_id) FILTER (is_arbitrage_traffic) AS bought,
       count(DISTINCT session_installation_id) FILTER (NOT is_arbitrage_traffic) AS organic
FROM screen_views
GROUP BY ALL
