-- Each user's one answer per point in time.
-- uses: consent_messages
SELECT *
FROM consent_messages
WHERE user_id IS NOT NULL AND ingestion_time IS NOT NULL
QUALIFY event_seq = max(event_seq) OVER (PARTITION BY user_id, ingestion_time)
