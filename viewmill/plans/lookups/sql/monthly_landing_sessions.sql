-- uses: landing_sessions
SELECT last_day(base_date) AS month_end, sum(screen_views)::BIGINT AS sessions,
       max(screen_views) AS best_day
FROM landing_sessions
GROUP BY ALL
