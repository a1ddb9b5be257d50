SELECT count(*) AS installations
FROM (SELECT session_installation_id
      FROM screen_views
      WHERE market = 'DE' AND base_date > DATE '2023-12-31' AND NOT is_arbitrage_traffic
      GROUP BY ALL
      HAVING min(user_id) = max(user_id))
