-- The consent messages that are JSON objects.
SELECT event_seq, message
FROM (SELECT event_seq, TRY_CAST(record_content AS JSON) AS message FROM consent_events)
WHERE json_type(message) = 'OBJECT'
