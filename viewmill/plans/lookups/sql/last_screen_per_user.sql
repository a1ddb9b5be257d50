SELECT user_id, screen_name, ingestion_ntz, event_seq
FROM screen_views
WHERE user_id IS NOT NULL AND ingestion_ntz IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingestion_ntz DESC, event_seq DESC) = 1
