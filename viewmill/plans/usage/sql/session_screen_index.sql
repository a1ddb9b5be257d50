SELECT market, session_installation_id, session_instance_id,
       row_number() OVER (PARTITION BY market, session_installation_id, session_instance_id
                          ORDER BY ingestion_ntz NULLS LAST, event_seq) AS screen_index,
       event_seq, screen_name, ingestion_ntz, base_date
FROM screen_views
