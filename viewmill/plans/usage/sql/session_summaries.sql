-- uses: placed_views
SELECT market, session_installation_id, session_instance_id, min(ingestion_ntz) AS started_at,
       max(ingestion_ntz) AS ended_at,
       first(screen_name ORDER BY ingestion_ntz, event_seq) AS entry_screen,
       last(screen_name ORDER BY ingestion_ntz, event_seq) AS exit_screen, count(*) AS view_count,
       first(v.user_id ORDER BY v.user_id IS NULL, ingestion_ntz, event_seq) AS user_id,
       first(v.user_id ORDER BY ingestion_ntz, event_seq) IS NULL AND count(v.user_id) > 0
           AS signed_in_midway
FROM placed_views v
GROUP BY market, session_installation_id, session_instance_id
