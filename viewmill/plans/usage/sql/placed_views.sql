-- Each screen view once, if its session and time are known.
SELECT DISTINCT *
FROM screen_views
WHERE session_installation_id IS NOT NULL AND session_instance_id IS NOT NULL
  AND ingestion_ntz IS NOT NULL
