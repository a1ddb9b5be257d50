-- uses: placed_views
WITH steps AS (
    SELECT market, screen_name AS from_screen,
           lead(screen_name) OVER (PARTITION BY market, session_installation_id, session_instance_id
                                   ORDER BY ingestion_ntz, event_seq) AS to_screen
    FROM placed_views
    WHERE screen_name IS NOT NULL
)
SELECT market, from_screen, to_screen, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY market, from_screen) AS share
FROM steps
GROUP BY market, from_screen, to_screen
